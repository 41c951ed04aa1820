"""Cleaning of the helpful-vote count, typed by reviewers as free text.

The raw value looks like ``'2'``, ``'1,234'``, ``' 12 '``, ``''`` or ``'n/a'``.
Cleaning drops thousands separators and converts leniently: anything that is
not a plain decimal number becomes null instead of failing the job. The
accepted grammar is spelled out as a regular expression rather than left to the
cast, because a bare cast also accepts Java-only forms such as hex floats,
``'5f'`` or ``'inf'`` and, under ANSI mode, throws on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction, optional exponent (after trimming white space).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Literal spellings of the special float values, after trimming white space.
SPECIAL_VALUES = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}


def strip_separators(col: Column | str, sep: str = ",") -> Column:
    """Remove every occurrence of ``sep`` and change nothing else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(sep), F.lit(""))


def lenient_float_cast(col: Column | str) -> Column:
    """String to the nearest 32-bit float, or null when the text is not a number."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    special = None
    for text, value in SPECIAL_VALUES.items():
        cond, val = trimmed == F.lit(text), F.lit(value).cast("float")
        special = F.when(cond, val) if special is None else special.when(cond, val)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("float")).otherwise(special)


def clean_vote(col: Column | str = "vote") -> Column:
    """The ETL's vote cleaning: drop commas, then convert leniently."""
    return lenient_float_cast(strip_separators(col))


def impute_vote(col: Column | str = "vote", fill: float = 0.0) -> Column:
    """Replace a null or NaN vote with ``fill``; infinities are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | F.isnan(c), F.lit(fill).cast("float")).otherwise(c)
