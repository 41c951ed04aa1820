"""The corpus operators applied to whole tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    decontamination,
    language,
    licenses,
    line_duplicates,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    toxicity,
)
from reviewlens.llm.tables import read_table, saved, word_count


def source_weights(docs: DataFrame) -> dict[str | None, int]:
    """Weights 1, 2, 3, 1, 2, 3, ... for the sources in code point order, null last."""
    sources = [r[0] for r in docs.select("source").distinct().collect()]
    return {s: 1 + i % 3 for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes.

    The mix is as large as the corpus, and no source is taken more than three
    times.
    """
    docs = read_table(spark, sf_dir, "documents")
    sizes = saved(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), mixing.document_hash("doc_id", "text").alias("key")),
        "document-sizes",
    )
    shares = mixing.plan_mix(sizes, source_weights(sizes))
    mixed = mixing.apply_mix(sizes, shares)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Place every document into one of eight shards of near-equal bytes; equal texts share a shard."""
    docs = read_table(spark, sf_dir, "documents")
    text = F.col("text")
    sizes = saved(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            sharding.group_hash(text).alias("key"),
        ),
        "document-bytes",
    )
    placed = sharding.assign_shards(sizes, sharding.shard_starts(sizes, shards), "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and say whether it passes the quality rules.

    Texts of under 50 words, and those of which over half the words repeat, fail
    at any setting of the rules.
    """
    rated = quality.apply_rules(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("passed")).alias("kept"),
    )


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search every document for 13-word passages of the benchmark items."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned from four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.train(docs.where(~held_out(5, 0)).select("lang", "text"))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.group_near_duplicates(read_table(spark, sf_dir, "documents"))


def train_toxicity(spark: SparkSession, sf_dir: str, documents: int = 20_000) -> toxicity.ToxicityModel:
    """Learn from about ``documents`` labeled documents, none of them from the held-out third."""
    labels = read_table(spark, sf_dir, "labels").where(F.col("toxic").isNotNull() & ~held_out(3, 1)).select("doc_id", "toxic")
    part = min(1.0, documents / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(part * 1_000_000)))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return toxicity.train(saved(docs.join(F.broadcast(chosen), "doc_id"), "toxicity-sample"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic; from 0.7 it counts as toxic."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, train_toxicity(spark, sf_dir))
    predicted = (F.col("toxicity") >= 0.7).cast("int")
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All spans of personal data in every document, and how many of each patterned kind."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    marked = saved(personal_data.mark(docs).drop("text"), "personal-data")
    found = personal_data.add_spans(marked, personal_data.train_classifier(marked))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS),
        F.sha2(personal_data.listed("base"), 256).alias("base_sha256"),
        personal_data.listed("spans").alias("spans"),
    )


def delete_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages of 50 words or more that an earlier document, or an earlier place, already has."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_duplicates.delete_repeated_passages(docs)


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document, and the families they belong to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, licenses.train(licenses.sample_paragraphs(docs)))
    families = F.array_join(F.array_sort(F.array_distinct(F.transform("licenses", lambda x: x["family"]))), ",")
    return found.select("doc_id", F.size("licenses").alias("n_notices"), families.alias("families"), "licenses")
