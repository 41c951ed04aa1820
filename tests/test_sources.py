"""JSON Lines reads, line quarantine, and the Parquet and CSV sinks."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.plans import staging
from reviewlens.sources.files import read_keyed_predictions, read_prediction_lines, write_csv, write_parquet
from reviewlens.sources.json_lines import read_labeled
from reviewlens.sources.quarantine import classify_lines
from reviewlens.streaming.jobs import json_stream

# Made-up feed lines covering each rule of the permissive read.
LINES = [
    '{"id": 1, "label": 1, "vote": "1,234", "verified": true, "unixReviewTime": 1400000000, "reviewText": "ok"}',
    '{"id": 2, "label": 1.0, "vote": 7, "verified": "yes", "style": {"Size:": "L"}}',
    '{"id": "3", "label": "bad", "summary": "Five Stars"}',
    '{"id": 4, "label": 0, "vote": "2", "verif',
    '',
    '   ',
    '{"reviewText": "Caf\\u00e9 \\"quoted\\"", "id": 5}',
    '{"id": 6, "label": null, "helpful": [1, 2]}',
]


def _write(lines):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_permissive_labeled_read(spark):
    rows = read_labeled(spark, _write(LINES)).collect()
    assert len(rows) == 6  # blank lines give no row
    first = rows[0]
    assert (first.id, first.label, first.vote, first.verified) == (1, 1, "1,234", True)
    assert first.unixReviewTime == datetime.datetime(2014, 5, 13, 16, 53, 20)
    assert (rows[1].id, rows[1].label, rows[1].vote, rows[1].verified) == (2, None, "7", None)
    assert (rows[2].id, rows[2].label, rows[2].summary) == (None, None, "Five Stars")
    assert all(v is None for v in rows[3])  # a line cut short is an all-null row
    assert rows[4].reviewText == 'Café "quoted"'
    assert (rows[5].id, rows[5].label) == (6, None)


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(i, "labeled", line) for i, line in enumerate(LINES)],
                               "line_id bigint, feed string, line string")
    out = {r.line_id: (r.reason, r.bad_fields) for r in classify_lines(df).collect()}
    assert set(out) == {0, 1, 2, 3, 6, 7}
    assert out[0] == (None, None)
    assert out[1] == ("wrong_type", ["label", "verified"])
    assert out[2] == ("wrong_type", ["id", "label"])
    assert out[3] == ("not_json", [])
    assert out[6] == (None, None) and out[7] == (None, None)


def test_quarantine_uses_each_feeds_schema(spark):
    line = '{"overall": 4, "id": "x"}'
    df = spark.createDataFrame([(1, "rated", line), (2, "labeled", line)], "line_id bigint, feed string, line string")
    out = {r.line_id: (r.reason, r.bad_fields) for r in classify_lines(df).collect()}
    assert out[1] == (None, None)  # id is an unknown key for rated lines
    assert out[2] == ("wrong_type", ["id"])


def test_single_file_parquet(spark):
    df = spark.range(1000).repartition(5).select(F.col("id"), (F.col("id") * 2).alias("x"))
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    write_parquet(df, path, single_file=True)
    assert len(glob.glob(os.path.join(path, "*.parquet"))) == 1
    assert spark.read.parquet(path).count() == 1000


def test_prediction_csv_keeps_nulls_and_replaces(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    write_csv(spark.createDataFrame([(9.0,)], "prediction double"), path, ["prediction"])
    df = spark.createDataFrame([(1.5,), (None,), (3.0,)], "prediction double")
    write_csv(df, path, ["prediction"])
    got = sorted(read_prediction_lines(spark, path).collect(), key=lambda r: (r.prediction is None, r.prediction))
    assert [r.prediction for r in got] == [1.5, 3.0, None]


def test_keyed_csv_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    df = spark.createDataFrame([(7, 1.0), (None, 0.0), (7, 1.0), (None, None)], "id bigint, prediction double")
    write_csv(df, path, ["id", "prediction"])
    text = "".join(open(f).read() for f in sorted(glob.glob(os.path.join(path, "part-*"))))
    assert "7,1.0" in text.splitlines()
    got = sorted(read_keyed_predictions(spark, path).collect(), key=repr)
    assert sorted(df.collect(), key=repr) == got


def test_schemas_are_fixed():
    assert [f.name for f in schemas.LABELED][:2] == ["id", "label"]
    assert len(schemas.RATED) == 10 and len(schemas.UNLABELED) == 9 and len(schemas.LABELED) == 11


def _expected_reason(line, schema):
    """Brute-force classification of one raw line, for comparison with the JVM check."""
    import json as _json

    if not line.strip():
        return "blank", None
    try:
        obj = _json.loads(line)
    except ValueError:
        return "not_json", []
    if not isinstance(obj, dict):
        return "not_json", []
    bad = []
    for field in schema:
        v = obj.get(field.name)
        if v is None:
            continue
        t = field.dataType.simpleString()
        is_int = isinstance(v, int) and not isinstance(v, bool)
        ok = {
            "string": True,
            "bigint": is_int and -(2 ** 63) <= v < 2 ** 63,
            "int": is_int and -(2 ** 31) <= v < 2 ** 31,
            "boolean": isinstance(v, bool),
            "float": isinstance(v, (int, float)) and not isinstance(v, bool),
            "timestamp": is_int,
        }[t]
        if not ok:
            bad.append(field.name)
    return ("wrong_type", sorted(bad)) if bad else (None, None)


def test_quarantine_matches_brute_force(spark, small):
    from reviewlens.schemas import FEED_SCHEMAS

    lines = spark.read.parquet(f"{small}/review_lines.parquet")
    got = {r.line_id: (r.reason, r.bad_fields) for r in classify_lines(lines).collect()}
    want = {}
    for r in lines.collect():
        reason = _expected_reason(r.line, FEED_SCHEMAS[r.feed])
        if reason[0] != "blank":
            want[r.line_id] = reason
    assert got == want
    assert any(v[0] == "not_json" for v in got.values()) and any(v[0] == "wrong_type" for v in got.values())


# Made-up lines that a lenient parser would take for something else, with the labeled record that each must give.
ODD_LINES = {
    '{"id": 5} and more': {},
    '[{"id": 1}, {"id": 2}]': {},
    '{"id": 1}, {"id": 2}': {},
    "{'id': 5}": {},
    "null": {},
    '{"id": 1, "unixReviewTime": "2014"}': {"id": 1},
    '{"id": 2, "unixReviewTime": 2014.0}': {"id": 2},
    '{"id": 3, "vote": 1.50, "summary": true}': {"id": 3, "vote": "1.50", "summary": "true"},
    '{"id": 4, "summary": {"a": 1}, "reviewText": [1]}': {"id": 4},
    '{"id": 6, "summary": "{a}", "reviewText": "say \\"vote\\": 7, or"}': {"id": 6, "summary": "{a}", "reviewText": 'say "vote": 7, or'},
    '{"id": 7, "style": {"id": 8, "vote": 9}}': {"id": 7},
}


def test_files_streams_and_quarantine_agree_on_odd_lines(spark, tmp_path):
    folder = _write([*ODD_LINES, "", " "])
    records = read_labeled(spark, folder)
    want = sorted((tuple(row.get(c) for c in records.columns) for row in ODD_LINES.values()), key=repr)
    assert sorted(map(tuple, records.collect()), key=repr) == want
    stream = json_stream(spark, folder).writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/progress")
    stream.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect()), key=repr) == want
    lines = spark.createDataFrame([("labeled", line) for line in ODD_LINES], "feed string, line string")
    reasons = [(r.reason, r.bad_fields) for r in classify_lines(lines).collect()]
    wrong = [("wrong_type", ["unixReviewTime"])] * 2 + [(None, None), ("wrong_type", ["reviewText", "summary"])] + [(None, None)] * 2
    assert reasons == [("not_json", [])] * 5 + wrong


def test_staged_folder_keeps_its_types(spark, tiny):
    staged = staging.parquet_scan_staged(spark, tiny)
    assert staged.schema == schemas.STAGED
    assert staged.exceptAll(staging.stage_reviews(spark.read.parquet(f"{tiny}/labeled_reviews.parquet"))).count() == 0
    assert staged.count() == spark.read.parquet(f"{tiny}/labeled_reviews.parquet").count()
