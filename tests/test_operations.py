"""Jobs that keep data and models current: upserts, redelivery, tuning, product ratings."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import labels, rating, redelivery, streams, upserts
from reviewlens.plans.staging import stage_reviews


def rows_of(df) -> list:
    return sorted(df.collect(), key=repr)


@pytest.mark.parametrize("size", ["tiny", "odd"])
def test_redelivery_matches_sql(spark, tiny, tmp_path, size):
    import duckdb

    folder = tiny
    if size == "odd":  # NaN, null, empty and swapped texts, made up for the test
        folder = str(tmp_path)
        for name in redelivery.REVIEW_TABLES:
            odd = spark.read.parquet(f"{tiny}/{name}.parquet").limit(3)
            swapped = odd.withColumns({"reviewText": F.col("summary"), "summary": F.lit(None).cast("string")})
            empty = swapped.withColumn("summary", F.lit(""))
            odd = odd.unionByName(odd).unionByName(swapped).unionByName(empty)
            if "overall" in odd.columns:
                odd = odd.unionByName(odd.withColumn("overall", F.lit(float("nan")).cast("float")))
            odd.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    con = duckdb.connect()
    for name in redelivery.REVIEW_TABLES:
        files = f"{folder}/{name}.parquet" + ("/*.parquet" if size == "odd" else "")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    want = sorted(con.execute(redelivery.REDELIVERY_SQL).fetchall(), key=repr)
    assert [tuple(r) for r in rows_of(redelivery.redelivery_report(spark, folder))] == want


# Made-up deliveries: ids sent again, also with nulls, without an id, cut short, empty, and an empty object.
DELIVERIES = [
    ['{"id": 1, "label": 1, "vote": "1,234", "reviewText": "old"}', '{"id": 2, "label": 0}', '{"label": 1}', "{}"],
    ['{"id": 1, "label": null, "summary": "newer", "vote": 1.50}', "", '{"id": 3, "reviewT', '{"id": 4, "reviewText": 1.50}'],
    [' {"id": 2, "label": 1}', '{"id": 2, "label": 0, "reviewText": "last"}', '{"label": 1}'],
]
CURRENT = [(1, None, 1.5, None, "newer"), (2, 0, None, "last", None), (4, None, None, "1.50", None)] + 2 * [(None, 1, None, None, None)] + 2 * [(None,) * 5]


def test_upserts_do_not_depend_on_runs(spark, tmp_path):
    lines = [(i, line) for i, line in enumerate(x for part in DELIVERIES for x in part)]
    table = spark.createDataFrame(lines, "line_id long, line string")
    want = sorted(CURRENT, key=repr)
    current = lambda state: sorted(map(tuple, upserts.read_state(spark, state.rpartition("/")[0], state).collect()), key=repr)
    assert current(upserts.upsert(spark, table, f"{tmp_path}/once")) == want
    in_parts = f"{tmp_path}/parts"
    for end in (4, 8, 8, 11):
        state = upserts.upsert(spark, table.filter(F.col("line_id") < end), in_parts)
        # A later run that stopped half-way leaves a state without a success marker.
        (tmp_path / "parts" / f"through_{end + 1}_stopped").mkdir(exist_ok=True)
    assert current(state) == want
    assert upserts.upsert(spark, table, in_parts) == state


def test_small_delivery_leaves_most_buckets_alone(spark, tmp_path):
    lines = spark.range(2000).select(F.col("id").alias("line_id"), F.concat(F.lit('{"id": '), "id", F.lit(', "label": 0}')).alias("line"))
    again = spark.createDataFrame([(2000, '{"id": 7, "label": 1}'), (2001, '{"id": 5000}'), (2002, "cut short")], lines.schema)
    table = str(tmp_path)
    first = {r.bucket: r.folder for r in spark.read.parquet(upserts.upsert(spark, lines, table, buckets=50)).collect()}
    state = upserts.upsert(spark, lines.unionAll(again), table)
    second = {r.bucket: r.folder for r in spark.read.parquet(state).collect()}
    assert len(first) == 50 and sum(first.get(b) != folder for b, folder in second.items()) <= 3
    rows = upserts.read_state(spark, table, state)
    assert rows.count() == 2002 and rows.where("id = 7").first().label == 1


def test_upserted_feed_has_the_last_line_of_each_id(spark, tiny):
    want = {}
    for r in spark.read.parquet(f"{tiny}/review_lines.parquet").where("feed = 'labeled'").orderBy("line_id").collect():
        try:
            record = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(record.get("id"), int):
            want[record["id"]] = (record.get("reviewText"), record.get("summary"))
    got = upserts.upsert_staged_reviews(spark, tiny).where("id IS NOT NULL").collect()
    assert len(got) == len(want) and {r.id: (r.reviewText, r.summary) for r in got} == want


def test_tuning_chooses_the_lowest_held_out_loss(spark, tiny):
    got = {r.c: r for r in labels.tune_classifier(spark, tiny, (0.1, 10.0)).collect()}
    staged = stage_reviews(spark.read.parquet(f"{tiny}/labeled_reviews.parquet")).where("id IS NOT NULL AND label IS NOT NULL")
    loss = right = 0
    for fold in range(5):
        test = F.pmod("id", F.lit(5)) == fold
        model = labels.fit_classifier(staged.where(~test), C=10.0)
        scored = labels.classifier_stage(model).with_probabilities(model.transform(staged.where(test)))
        for r in scored.select("label", "prediction", "probability").collect():
            loss -= math.log(max(1e-15, r.probability[r.label]))
            right += r.prediction == r.label
    n = staged.count()
    assert got[10.0].scored_rows == n and math.isclose(got[10.0].log_loss, loss / n, rel_tol=1e-6)
    assert math.isclose(got[10.0].accuracy, right / n)
    assert [r.c for r in got.values() if r.chosen] == [min(got.values(), key=lambda r: r.log_loss).c]


def test_reviewer_bias_follows_the_fit(spark, tiny):
    got = rating.reviewer_rating_bias(spark, tiny).collect()
    rated = rating.with_target(spark.read.parquet(f"{tiny}/rated_reviews.parquet"))
    assert sum(r.reviews for r in got) == rated.where("reviewerID IS NOT NULL").count()
    spread = rated.agg(F.var_pop("overall") * F.count("*")).first()[0]
    assert sum(r.reviews * r.difference**2 for r in got) <= spread


def test_product_ratings_do_not_depend_on_batches(spark, tiny, tmp_path):
    from reviewlens.streaming.jobs import parquet_stream, product_ratings_stream, read_product_ratings

    unrated = spark.read.parquet(f"{tiny}/unrated_reviews.parquet")
    model = rating.fit_rating_model(spark.read.parquet(f"{tiny}/rated_reviews.parquet"))
    inbox, out, progress = (f"{tmp_path}/{n}" for n in ("inbox", "out", "progress"))
    for part in range(2):  # each arrival is handled by a run of its own
        unrated.where(F.pmod(F.xxhash64("reviewText"), F.lit(2)) == part).write.mode("append").parquet(inbox)
        stream = parquet_stream(spark, inbox, unrated.schema, max_files=2)
        streams.run_to_completion(product_ratings_stream(stream, model, out, progress))
    scored = model.transform(unrated).where("asin IS NOT NULL AND unixReviewTime IS NOT NULL")
    want = scored.groupBy("asin", F.trunc("unixReviewTime", "month").alias("month")).agg(F.count("*").alias("n"), F.avg("prediction").alias("p"))
    want = {(r.asin, r.month): (r.n, r.p) for r in want.collect()}
    got = {(r.asin, r.month): (r.reviews, r.mean_prediction) for r in read_product_ratings(spark, out).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and math.isclose(got[k][1], p, rel_tol=1e-9) for k, (n, p) in want.items())
