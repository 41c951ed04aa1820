"""Named, numbered model versions stored as Spark ML model folders.

A model name is a folder under the registry root; each version is a numbered
subfolder holding a saved ``PipelineModel``: ``<root>/<name>/<version>``.
Registering claims the next free number with an atomic create-if-absent of a
marker file, so two trainers never write the same version and an existing
version is never overwritten. A version counts once a second marker says that it was saved
completely. Paths go through the Hadoop file system API, so the root may be on
HDFS, S3 or a local disk alike.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from reviewlens.session import file_system

REGISTRY_KEY = "spark.reviewlens.modelRegistry"
_MAX_CLAIM_ATTEMPTS = 1000


def default_root(spark: SparkSession) -> str:
    """``spark.reviewlens.modelRegistry``, else a folder of the warehouse: the same in every application."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return spark.conf.get(REGISTRY_KEY, None) or f"{warehouse}/model-registry"


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    def _fs_path(self, path: str):
        return file_system(self.spark, path)

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{int(version)}"

    def versions(self, name: str) -> list[int]:
        """Completely saved versions of ``name`` that aren't withdrawn, ascending."""
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        names = {status.getPath().getName() for status in fs.listStatus(p)}
        saved = (int(n.removesuffix(".saved")) for n in names if n.endswith(".saved"))
        return sorted(v for v in saved if f"{v}.withdrawn" not in names)

    def register(self, model: PipelineModel, name: str) -> int:
        """Save ``model`` as the next version of ``name`` and return the version number."""
        version = max(self.versions(name), default=0) + 1
        for _ in range(_MAX_CLAIM_ATTEMPTS):
            fs, marker = self._fs_path(f"{self.root}/{name}/{version}.claimed")
            fs.mkdirs(marker.getParent())
            if fs.createNewFile(marker):
                model.write().save(self.path(name, version))
                fs.createNewFile(self._fs_path(f"{self.root}/{name}/{version}.saved")[1])
                return version
            version += 1
        raise RuntimeError(f"could not claim a version of {name!r} under {self.root}")

    def withdraw(self, name: str, version: int) -> None:
        """Take a version out of use for good; its number isn't given again and its files stay."""
        fs, marker = self._fs_path(f"{self.root}/{name}/{int(version)}.withdrawn")
        fs.createNewFile(marker)

    def load(self, name: str, version: int, spark: SparkSession | None = None) -> PipelineModel:
        """Load a completely saved version; ``spark`` chooses the session the loaded model is bound to."""
        if int(version) not in self.versions(name):
            raise ValueError(f"{name!r} has no saved version {version} under {self.root}")
        reader = PipelineModel.read()
        if spark is not None:
            reader = reader.session(spark)
        return reader.load(self.path(name, version))
