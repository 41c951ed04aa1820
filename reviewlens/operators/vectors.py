"""Plain-column views of ML vectors, for export and inspection.

A sparse vector column is opaque to SQL. These helpers expose it as two arrays,
``indices`` (ascending) and ``values``, keeping only non-zero entries, so that
feature tables can be written to any format or compared with SQL results. The
conversion stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_struct(col: str | Column) -> Column:
    """The vector's storage struct: ``type`` (0 sparse, 1 dense), ``size``, ``indices``, ``values``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unwrap_udt(c)


def with_vector_arrays(df: DataFrame, col: str, indices: str = "indices", values: str = "values") -> DataFrame:
    """Replace vector column ``col`` by its non-zero ``indices`` and ``values`` arrays."""
    s = "__vector_storage"
    out = df.withColumn(s, vector_struct(col))
    vals = F.col(s)["values"]
    dense_pairs = F.transform(vals, lambda v, k: F.struct(k.alias("i"), v.alias("v")))
    sparse_pairs = F.transform(F.col(s)["indices"], lambda i, k: F.struct(i.alias("i"), vals[k].alias("v")))
    pairs = F.filter(F.when(F.col(s)["type"] == 1, dense_pairs).otherwise(sparse_pairs), lambda p: p["v"] != 0)
    out = out.withColumn(indices, F.transform(pairs, lambda p: p["i"])).withColumn(
        values, F.transform(pairs, lambda p: p["v"]))
    return out.drop(s, col) if col not in (indices, values) else out.drop(s)
