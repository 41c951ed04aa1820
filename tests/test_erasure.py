"""Erasing reviewers leaves exactly the other rows, also after a stop half-way, and replaces what was derived from them."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.registry import ModelRegistry
from reviewlens.plans import erasure, labels
from reviewlens.plans.staging import stage_reviews
from reviewlens.sources.files import read_keyed_predictions, read_staged


def rows_of(spark, service, name):
    return sorted(map(str, erasure.read_current(spark, f"{service.reviews}/{name}").collect()))


@pytest.fixture
def service(spark, tiny, tmp_path):
    service = erasure.ReviewService(*(str(tmp_path / n) for n in ("reviews", "staged", "predictions", "rating")), "labels", str(tmp_path / "registry"))
    for name in erasure.TABLES:
        erasure.replace_table(spark.read.parquet(f"{tiny}/{name}.parquet"), f"{service.reviews}/{name}")
    return service


def test_erasure_survives_a_stop_and_can_be_repeated(spark, tiny, service, monkeypatch):
    registry = ModelRegistry(spark, service.registry)
    labeled = spark.read.parquet(f"{tiny}/labeled_reviews.parquet")
    registry.register(labels.fit_classifier(stage_reviews(labeled)), "labels")
    top = [r[0] for r in labeled.where("reviewerID is not null").groupBy("reviewerID").count().orderBy(F.desc("count"), "reviewerID").limit(3).collect()]
    requests = spark.createDataFrame([(r,) for r in [*top, top[0], None, top[1].lower()]], "reviewerID string")
    expected = {
        name: sorted(str(r) for r in spark.read.parquet(f"{tiny}/{name}.parquet").collect() if r.reviewerID not in top) for name in erasure.TABLES
    }

    whole = erasure.replace_table

    def stop_at_rated(rows, table):
        if table.endswith("/rated_reviews"):
            rows.limit(2).write.parquet(f"{table}/2")
            pathlib.Path(table, "2", "_SUCCESS").unlink()
            raise RuntimeError("stopped")
        whole(rows, table)

    monkeypatch.setattr(erasure, "replace_table", stop_at_rated)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_reviewers(spark, service, requests)
    monkeypatch.setattr(erasure, "replace_table", whole)

    result = erasure.erase_reviewers(spark, service, requests)
    counts = {r.table_name: r["count"] for r in result.groupBy("table_name").count().collect()}
    assert {name: rows_of(spark, service, name) for name in erasure.TABLES} == expected
    assert counts == {name: len(rows) for name, rows in expected.items()}
    assert result.where("prediction is null or isnan(prediction)").isEmpty()
    assert registry.versions("labels") == [2]
    assert read_staged(spark, service.staged).count() == counts["labeled_reviews"]
    written = read_keyed_predictions(spark, service.predictions)
    scored = result.where("table_name = 'unlabeled_reviews'").select("id", "prediction")
    assert sorted(map(str, written.collect())) == sorted(map(str, scored.collect()))
    for name in erasure.TABLES:
        older = spark.read.parquet(f"{service.reviews}/{name}/1")
        assert older.isEmpty()


def test_nothing_is_erased_without_requests(spark, service):
    before = {name: rows_of(spark, service, name) for name in erasure.TABLES}
    registry = ModelRegistry(spark, service.registry)
    registry.register(labels.fit_classifier(stage_reviews(erasure.read_current(spark, f"{service.reviews}/labeled_reviews"))), "labels")
    result = erasure.erase_reviewers(spark, service, spark.createDataFrame([(None,)], "reviewerID string"))
    assert {name: rows_of(spark, service, name) for name in erasure.TABLES} == before
    assert result.count() == sum(map(len, before.values()))
    assert registry.versions("labels") == [1, 2]
