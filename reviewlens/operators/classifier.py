"""L2-penalized logistic regression over arbitrary integer class labels.

The classifier minimizes ``C * sum(log loss) + 1/2 * ||W||^2`` with unpenalized
intercepts and no feature scaling, for any integer labels (0/1, or star
ratings 1..5). Classes are indexed in numeric order and mapped back on
prediction; at least two are required.

A quasi-Newton method (:mod:`reviewlens.operators.newton`) solves two classes, and
multinomial problems of up to ``MAX_MULTINOMIAL_PARAMETERS`` weights, in
a few dozen cheap passes over the data. Wider problems use Spark's
``LogisticRegression`` (binomial for two classes) with ``regParam = 1 / (C * n)`` over the ``n`` labeled
rows and ``standardization=False``, which has the same optimum. A fit that does
not converge within ``maxIter`` iterations fails. Either way the
fitted model is a coefficient matrix applied in the JVM, with ``C``, the seed,
the classes and the training row count recorded on it and saved with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed, HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
    MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.linear import struct_margin
from reviewlens.operators.newton import MAX_MULTINOMIAL_PARAMETERS
from reviewlens.operators.newton import MAX_WIDTH as NEWTON_MAX_WIDTH
from reviewlens.operators.newton import Fit, fit_logistic
from reviewlens.operators.vectors import vector_struct

# Upper bound on distinct labels; more than this means the label column is not a class.
MAX_CLASSES = 10_000


class _ClassifierParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, HasMaxIter, HasTol):
    C = Param(Params._dummy(), "C", "inverse of the L2 penalty strength", typeConverter=TypeConverters.toFloat)

    def getC(self) -> float:
        return self.getOrDefault(self.C)


class LabelClassifier(Estimator, _ClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator for :class:`LabelClassifierModel` (see module docstring)."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                 C=10.0, seed=43, maxIter=10000, tol=1e-6):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction",
                         C=10.0, seed=43, maxIter=10000, tol=1e-6)
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                  C=10.0, seed=43, maxIter=10000, tol=1e-6):
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LabelClassifierModel":
        return self._fit_all(dataset, None, [(self.getC(), None)])[0]

    def fit_without_folds(self, dataset: DataFrame, fold_col: str, folds: int, strengths: Sequence[float]
                          ) -> dict[tuple[float, int], "LabelClassifierModel"]:
        """For each C of ``strengths`` and fold (0 to ``folds - 1``), the model fitted on the rows of all other folds.

        Each equals the model of a fit on these rows alone, but all fits go over the data together.
        """
        fits = [(C, part) for C in dict.fromkeys(map(float, strengths)) for part in range(folds)]
        return dict(zip(fits, self._fit_all(dataset, fold_col, fits)))

    def _fit_all(self, dataset: DataFrame, fold_col: str | None, fits: list[tuple[float, int | None]]
                 ) -> list["LabelClassifierModel"]:
        label = self.getLabelCol()
        if not all(C > 0 for C, _ in fits):
            raise ValueError("C must be positive")
        labeled = dataset.filter(F.col(label).isNotNull())
        # One row per class and fold: bounded by the number of classes, not by the data.
        keys = [F.col(label).alias("label"), (F.lit(-1) if fold_col is None else F.col(fold_col)).alias("fold")]
        most = MAX_CLASSES * len({part for _, part in fits})
        counts = labeled.groupBy(*keys).count().limit(most + 1).collect()
        if len(counts) > most or len({r["label"] for r in counts}) > MAX_CLASSES:
            raise ValueError(f"more than {MAX_CLASSES} distinct values in {label!r}; not a class label")
        seen = {part: Counter() for _, part in fits}
        for part, rows in seen.items():
            for r in counts:
                if part is None or r["fold"] != part:
                    rows[int(r["label"])] += int(r["count"])
            if len(rows) < 2:
                raise ValueError(f"need at least two distinct values of {label!r} to train, found {sorted(rows)}")
        v = vector_struct(self.getFeaturesCol())
        # A dense vector's storage has no size field; its values array has the full width.
        width = int(labeled.select(F.coalesce(v["size"], F.size(v["values"])).alias("size")).first()["size"])
        models = {}
        # Fits that see the same classes are solved together.
        for classes in {tuple(sorted(rows)) for rows in seen.values()}:
            own = [fit for fit in fits if tuple(sorted(seen[fit[1]])) == classes]
            for fit, (coefficients, intercepts) in zip(own, self._solve(labeled, fold_col, classes, width, own, seen)):
                model = LabelClassifierModel(list(classes), coefficients, intercepts, training_rows=seen[fit[1]].total())
                self._copyValues(model)
                models[fit] = model._set(C=fit[0])
        return [models[fit] for fit in fits]

    def _solve(self, labeled: DataFrame, fold_col: str | None, classes: tuple[int, ...], width: int,
               fits: list[tuple[float, int | None]], seen: dict) -> list[tuple[list, list]]:
        """Coefficients and intercepts of each fit, over the rows of ``classes``."""
        index_col = "__class_index"
        position = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(self.getLabelCol()))
        indexed = labeled.withColumn(index_col, (position - 1).cast("double")).filter(F.col(index_col) >= 0)
        features = self.getFeaturesCol()
        if width <= NEWTON_MAX_WIDTH and (len(classes) == 2 or len(classes) * (width + 1) <= MAX_MULTINOMIAL_PARAMETERS):
            solved = fit_logistic(indexed, features, index_col, len(classes), width, [Fit(*fit) for fit in fits], fold_col,
                                  max_iter=self.getMaxIter(), tol=self.getTol())
            return [(w.tolist(), b.tolist()) for w, b in solved]
        results = []
        for C, part in fits:
            lr = LogisticRegression(
                featuresCol=features, labelCol=index_col,
                regParam=1.0 / (C * seen[part].total()), elasticNetParam=0.0, standardization=False, fitIntercept=True,
                maxIter=self.getMaxIter(), tol=self.getTol(), family="binomial" if len(classes) == 2 else "multinomial",
            ).fit(indexed if part is None else indexed.filter(F.col(fold_col) != part))
            if lr.summary.totalIterations >= self.getMaxIter():
                raise RuntimeError(f"the fit did not converge in {self.getMaxIter()} iterations")
            results.append((lr.coefficientMatrix.toArray().tolist(), lr.interceptVector.toArray().tolist()))
        return results


class LabelClassifierModel(Model, _ClassifierParams, MLWritable, MLReadable):
    """Fitted :class:`LabelClassifier`: appends the most probable class as a double.

    ``coefficients`` holds one weight row per class, or a single row (for the
    second class against the first) when there are two classes.
    """

    def __init__(self, classes: list[int] | None = None, coefficients: list[list[float]] | None = None,
                 intercepts: list[float] | None = None, training_rows: int = 0):
        super().__init__()
        self.classes = [int(c) for c in (classes or [])]
        self.coefficients = [list(map(float, row)) for row in (coefficients or [])]
        self.intercepts = [float(b) for b in (intercepts or [])]
        self.training_rows = int(training_rows)

    def _margins(self, v):
        return [struct_margin(v, w, b) for w, b in zip(self.coefficients, self.intercepts)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tmp = "__features_struct"
        out = dataset.withColumn(tmp, vector_struct(self.getFeaturesCol()))
        margins = self._margins(F.col(tmp))
        labels = [F.lit(float(c)) for c in self.classes]
        if len(margins) == 1:
            prediction = F.when(margins[0] > 0, labels[1]).otherwise(labels[0])
        else:
            # Highest margin wins; ties go to the first class.
            best = F.greatest(*margins)
            prediction = None
            for m, c in zip(margins, labels):
                prediction = F.when(m == best, c) if prediction is None else prediction.when(m == best, c)
        return out.withColumn(self.getPredictionCol(), prediction).drop(tmp)

    def with_probabilities(self, dataset: DataFrame, output_col: str = "probability") -> DataFrame:
        """Append an array of class probabilities, in the order of ``classes``."""
        tmp = "__features_struct"
        out = dataset.withColumn(tmp, vector_struct(self.getFeaturesCol()))
        margins = self._margins(F.col(tmp))
        if len(margins) == 1:
            # Each by itself: 1 - p would lose the digits of a small probability.
            probs = F.array(1.0 / (1.0 + F.exp(margins[0])), 1.0 / (1.0 + F.exp(-margins[0])))
        else:
            top = F.greatest(*margins)
            exps = [F.exp(m - top) for m in margins]
            total = exps[0]
            for e in exps[1:]:
                total = total + e
            probs = F.array(*[e / total for e in exps])
        return out.withColumn(output_col, probs).drop(tmp)

    def coefficient_rows(self) -> list[tuple[int, int, float]]:
        """``(class_position, idx, weight)`` rows, ``idx = -1`` for the intercept.

        A two-class model has one coefficient row, at class position 1.
        """
        first = 1 if len(self.coefficients) == 1 else 0
        rows = []
        for k, (coefs, b) in enumerate(zip(self.coefficients, self.intercepts)):
            rows.append((k + first, -1, b))
            rows.extend((k + first, i, w) for i, w in enumerate(coefs))
        return rows

    def training_objective(self, dataset: DataFrame) -> tuple[float, int]:
        """``C * sum(log loss) + 1/2 * ||W||^2`` over the labeled rows of ``dataset``, and their count.

        The loss sum is one distributed aggregation over margins computed in the JVM.
        """
        label = self.getLabelCol()
        tmp = "__features_struct"
        labeled = dataset.filter(F.col(label).isNotNull()).withColumn(tmp, vector_struct(self.getFeaturesCol()))
        margins = self._margins(F.col(tmp))
        position = F.array_position(F.array(*[F.lit(c) for c in self.classes]), F.col(label))
        if len(margins) == 1:
            z = F.when(position == 2, -margins[0]).otherwise(margins[0])
            loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
        else:
            raw = F.array(*margins)
            top = F.array_max(raw)
            lse = top + F.log(F.aggregate(raw, F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))
            loss = lse - F.element_at(raw, position.cast("int"))
        total = labeled.agg(F.sum(loss).alias("loss"), F.count(F.lit(1)).alias("n")).first()
        penalty = 0.5 * sum(w * w for row in self.coefficients for w in row)
        return self.getC() * float(total["loss"] or 0.0) + penalty, int(total["n"])

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, instance: LabelClassifierModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        m = self.instance
        extra = {"classes": m.classes, "coefficients": m.coefficients, "intercepts": m.intercepts,
                 "trainingRows": m.training_rows}
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, extraMetadata=extra)


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> LabelClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.cls(metadata["classes"], metadata["coefficients"], metadata["intercepts"],
                         metadata["trainingRows"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        model._resetUid(metadata["uid"])
        return model
