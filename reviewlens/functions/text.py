"""Column expressions that prepare review text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen next to the scan with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.schemas import TEXT_COLUMNS


def concat_skip_nulls(*cols: str, sep: str = " ") -> Column:
    """Rating path: join the present parts with ``sep``; a null part is skipped.

    ``(null, 'b')`` gives ``'b'``; two nulls give ``''``; never null.
    """
    return F.concat_ws(sep, *[F.col(c) for c in cols])


def concat_fill_nulls(*cols: str, sep: str = " ") -> Column:
    """Label path: fill nulls with ``''`` first, so there are always k - 1 separators.

    ``(null, 'b')`` gives ``' b'``; two nulls give ``' '``; never null.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def joined_name(cols: Sequence[str]) -> str:
    """Name of a concatenated column: the input names joined by ``_``."""
    return "_".join(cols)


def fill_null_text(df: DataFrame, cols: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Replace null text with the empty string in ``cols``, leaving other columns alone."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in cols})
