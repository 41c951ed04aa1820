"""End-to-end label workflows from raw JSON Lines, each in one Spark application.

``etl_and_train`` stages labeled lines and trains a new classifier version on
exactly what it staged; ``etl_and_predict`` stages keyed unlabeled lines and
scores them with a chosen version. Staging always finishes (or raises) before
the next step starts, and each run stages to a path of its own, so a failed
staging can never lead to training or scoring on an earlier run's data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reviewlens.plans.labels import DEFAULT_C, DEFAULT_SEED, predict, train
from reviewlens.plans.staging import etl
from reviewlens.session import scratch_path


def etl_and_train(spark: SparkSession, input_path: str, model_name: str, C: float = DEFAULT_C,
                  seed: int = DEFAULT_SEED, staged_path: str | None = None,
                  registry_root: str | None = None) -> tuple[int, str]:
    """Labeled JSON Lines -> staged Parquet -> new version of ``model_name``; returns (version, staged path)."""
    staged_path = staged_path or scratch_path(spark, "staged-train")
    etl(spark, input_path, staged_path)
    return train(spark, staged_path, model_name, C=C, seed=seed, registry_root=registry_root), staged_path


def etl_and_predict(spark: SparkSession, input_path: str, output_path: str, model_name: str, version: int,
                    staged_path: str | None = None, registry_root: str | None = None) -> int:
    """Keyed JSON Lines -> staged Parquet -> ``id,prediction`` CSV; returns the number of scored rows."""
    staged_path = staged_path or scratch_path(spark, "staged-score")
    etl(spark, input_path, staged_path)
    return predict(spark, staged_path, output_path, model_name, version, registry_root=registry_root)
