"""Streaming staging survives stops and restarts without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

from reviewlens.plans.staging import stage_reviews
from reviewlens.sources.json_lines import read_labeled
from reviewlens.streaming.jobs import json_stream, stage_stream

# Made-up review lines, one repeated as a source would deliver it twice.
BATCHES = [
    ['{"id": 1, "label": 1, "vote": "1,234", "reviewText": "good"}', '{"id": 2, "label": 0, "vote": "n/a"}'],
    ['{"id": 3, "label": 1, "summary": "Five Stars"}', '{"id": 3, "label": 1, "summary": "Five Stars"}', ''],
    ['{"id": 4, "label": 0, "vote": "2", "verif'],
]


def test_stage_stream_restarts_without_loss_or_duplicates(spark):
    base = tempfile.mkdtemp(prefix="run-")
    inbox, out, checkpoint = (os.path.join(base, n) for n in ("inbox", "out", "checkpoint"))
    os.makedirs(inbox)
    for i, lines in enumerate(BATCHES):
        with open(os.path.join(inbox, f"arrival-{i}.json"), "w") as f:
            f.write("\n".join(lines) + "\n")
        # Each arrival is handled by a fresh run that resumes from the checkpoint.
        stage_stream(spark, inbox, out, checkpoint).awaitTermination()
    stage_stream(spark, inbox, out, checkpoint).awaitTermination()
    streamed = sorted(spark.read.parquet(out).collect(), key=repr)
    batch = sorted(stage_reviews(read_labeled(spark, inbox)).collect(), key=repr)
    assert streamed == batch
    assert len(streamed) == 5


def test_backlog_is_cut_into_bounded_batches(spark):
    base = tempfile.mkdtemp(prefix="run-")
    inbox, out, checkpoint = (os.path.join(base, n) for n in ("inbox", "out", "checkpoint"))
    os.makedirs(inbox)
    for i, lines in enumerate(BATCHES):
        with open(os.path.join(inbox, f"arrival-{i}.json"), "w") as f:
            f.write("\n".join(lines) + "\n")
    query = (stage_reviews(json_stream(spark, inbox, max_files=1)).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
    assert spark.read.parquet(out).count() == 5
