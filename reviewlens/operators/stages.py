"""Stateless pipeline stages that Spark ML does not ship.

Both are ordinary ``Transformer`` subclasses with default parameter
persistence, so a fitted pipeline that contains them saves and loads like one
made of built-in stages.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasNumFeatures, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.hashing import hash_token_lists, token_buckets
from reviewlens.functions.text import concat_fill_nulls, concat_skip_nulls, joined_name


class ConcatColumns(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Joins text columns with a separator into one column.

    With ``skipNulls`` false (the default) nulls become empty strings first, so
    k columns always give k - 1 separators; with it true, null parts are left
    out. The output column defaults to the input names joined by ``_``.
    """

    sep = Param(Params._dummy(), "sep", "separator between parts", typeConverter=TypeConverters.toString)
    skipNulls = Param(Params._dummy(), "skipNulls", "leave null parts out instead of using ''",
                      typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol=None, sep=" ", skipNulls=False):
        super().__init__()
        self._setDefault(sep=" ", skipNulls=False)
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCols=None, outputCol=None, sep=" ", skipNulls=False):
        return self._set(**self._input_kwargs)

    def output_name(self) -> str:
        if self.isSet(self.outputCol):
            return self.getOutputCol()
        return joined_name(self.getInputCols())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        sep = self.getOrDefault(self.sep)
        expr = concat_skip_nulls(*cols, sep=sep) if self.getOrDefault(self.skipNulls) else concat_fill_nulls(*cols, sep=sep)
        return dataset.withColumn(self.output_name(), expr)


def _hashing_udf(width: int, seed: int, signed: bool):
    @F.arrow_udf(VectorUDT())
    def hashed(tokens: pa.Array) -> pa.Array:
        return hash_token_lists(tokens, width, seed, signed)

    return hashed


def token_bucket_udf(width: int, seed: int, signed: bool):
    """Column function: the bucket a single token string falls in, for inspecting a hashing."""
    @F.arrow_udf("int")
    def bucket(tokens: pa.Array) -> pa.Array:
        return token_buckets(tokens, width, seed, signed)

    return bucket


class SignedHashingTF(Transformer, HasInputCol, HasOutputCol, HasNumFeatures,
                      DefaultParamsReadable, DefaultParamsWritable):
    """Hashed term counts with a chosen seed and, optionally, alternating signs.

    The label path's vocabulary-free features: each token adds +1 or -1 (by the
    sign of its hash) to bucket ``|h| mod numFeatures``. With ``signed`` false
    and seed 42 it reproduces Spark's ``HashingTF``. Runs as one Arrow UDF per
    batch, row-local, so it never shuffles.
    """

    seed = Param(Params._dummy(), "seed", "MurmurHash3 seed", typeConverter=TypeConverters.toInt)
    signed = Param(Params._dummy(), "signed", "add -1 for tokens with a negative hash",
                   typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, numFeatures=1000, seed=0, signed=True):
        super().__init__()
        self._setDefault(numFeatures=1000, seed=0, signed=True)
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol=None, outputCol=None, numFeatures=1000, seed=0, signed=True):
        return self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        width = self.getNumFeatures()
        if width < 1:
            raise ValueError("numFeatures must be positive")
        udf = _hashing_udf(width, self.getOrDefault(self.seed), self.getOrDefault(self.signed))
        return dataset.withColumn(self.getOutputCol(), udf(F.col(self.getInputCol())))
