"""Tables stored as folders stream completely, odd lines are told apart, and versions count once saved."""

from reviewlens.operators.registry import ModelRegistry
from reviewlens.plans.streams import table_stream
from reviewlens.sources.quarantine import classify_lines


def test_stream_reads_folder_and_file(spark, tmp_path):
    spark.range(40).repartition(3).write.parquet(f"{tmp_path}/parts.parquet")
    out, progress = f"{tmp_path}/out", f"{tmp_path}/progress"
    stream = table_stream(spark, str(tmp_path), "parts").writeStream.format("parquet").option("checkpointLocation", progress)
    stream.trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == 40


def test_only_one_complete_object_is_json(spark):
    # Lines made up for the test: one good, the others not a single JSON object.
    lines = ['{"id": 5}', "{'id': 5}", '{"id": 5} tail', '[{"id": 5}]', '{"id": 5}, {"id": 6}', '{"id": NaN}', '{"id": 5', "null"]
    table = spark.createDataFrame([("labeled", x) for x in lines], "feed string, line string")
    assert [r.reason for r in classify_lines(table).collect()] == [None] + ["not_json"] * 7


def test_half_written_version_is_not_listed(spark, tmp_path):
    folder = tmp_path / "reviews"
    (folder / "1").mkdir(parents=True)
    (folder / "1.claimed").touch()
    assert ModelRegistry(spark, str(tmp_path)).versions("reviews") == []
