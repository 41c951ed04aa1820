"""Applying an arbitrary Python model to batches of columns on the executors.

Models trained outside Spark ML (any object with a batch ``predict``) are
applied through an iterator Pandas UDF: each task loads the model once, then
feeds it Arrow batches of the chosen columns as a pandas DataFrame and gets
one prediction per row back. Rows keep their order within a batch, so every
prediction stays with its own row whatever the batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Predictor = Callable[[pd.DataFrame], "pd.Series | Sequence[float]"]


def model_udf(load_model: Callable[[], Predictor], input_cols: Sequence[str], return_type: str = "double"):
    """Column function scoring ``input_cols`` with the model that ``load_model()`` returns on each task."""
    names = list(input_cols)

    @F.pandas_udf(return_type)
    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        model = load_model()
        for columns in batches:
            frame = pd.concat(list(columns), axis=1, keys=names)
            result = model(frame)
            out = result.reset_index(drop=True) if isinstance(result, pd.Series) else pd.Series(list(result))
            if len(out) != len(frame):
                raise ValueError(f"model returned {len(out)} predictions for {len(frame)} rows")
            yield out

    return predict


def score_with_model(df: DataFrame, load_model: Callable[[], Predictor], input_cols: Sequence[str],
                     output_col: str = "prediction", return_type: str = "double") -> DataFrame:
    """Append ``output_col`` = the model's prediction for each row."""
    udf = model_udf(load_model, input_cols, return_type)
    return df.withColumn(output_col, udf(*[F.col(c) for c in input_cols]))
