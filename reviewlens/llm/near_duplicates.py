"""Group near-duplicate documents by a join of MinHash signatures.

A document is the set of its five-word shingles; two documents are linked if
their sets have a Jaccard similarity of at least 0.75. The steps:

1. Each text becomes a hash of its whole set and a signature of 32 MinHash
   coordinates. Documents with one set are one class and go on as one.
2. Every class is posted under each of its coordinate-value pairs. Pairs that
   only one class has can't match anything and are dropped, and so are classes
   that keep fewer than ``LEAST_MATCHES`` pairs: at that similarity two
   signatures agree in fewer coordinates with a probability of 2 in 100,000.
3. Two classes that agree in at least ``LEAST_MATCHES`` coordinates share one
   of each other's rarest pairs, so a class stays posted under its rarest pairs
   only (its prefix). Pairs that a common passage spreads over many documents
   rank last and hardly ever form a posting list.
4. Within a posting list, collisions are counted over whole signatures, and what
   reaches the threshold is confirmed on the full shingle sets. Pairs that are
   already connected are skipped, so a list gives fewer links than it has
   members, however similar these are. Long lists are compared block by block
   in separate tasks.
5. Links are joined to components.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from reviewlens._pickling import ship_by_value
from reviewlens.llm.components import least_members
from reviewlens.llm.tables import keys_to_join, saved

ship_by_value(__name__)

SHINGLE = 5
#: Similarity in percent from which documents are linked.
SIMILAR = 75
COORDINATES = 32
LEAST_MATCHES = 14
#: Members of a posting list that one task compares with each other.
BLOCK = 2000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(20).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text of fewer words is one shingle, one without words has none."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    each = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    length = min(SHINGLE, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ each[i : len(words) - length + 1 + i]) * _STEP
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The least product of the shingle hashes with each of 32 odd factors."""
    parts = [found[i : i + 8192, None] * _FACTORS for i in range(0, len(found), 8192)]
    return np.min([p.min(axis=0) for p in parts], axis=0)


_DESCRIBED = T.StructType().add("n_shingles", T.LongType()).add("same", T.BinaryType()).add("posts", T.ArrayType(T.LongType()))


@pandas_udf(_DESCRIBED)
def describe(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        same = xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None
        rows.append((len(found), same, signature(found).view(np.int64) if len(found) else []))
    return pd.DataFrame(rows, columns=["n_shingles", "same", "posts"])


@pandas_udf(T.BinaryType())
def shingle_set(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(t).tobytes() for t in texts])


def _postings(classes: DataFrame) -> DataFrame:
    """Each class with its prefix: the rarest of the coordinate-value pairs that it shares, with their frequencies."""
    posts = classes.select("id", F.explode("posts").alias("post"))
    shared = posts.groupBy("post").agg(F.count("*").alias("n")).where("n > 1")
    by_class = posts.join(shared, "post").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "post"))).alias("own"))
    enough = by_class.where(F.size("own") >= LEAST_MATCHES)
    return enough.select("id", F.slice("own", 1, F.size("own") - (LEAST_MATCHES - 1)).alias("prefix"))


def _in_lists(members: DataFrame) -> DataFrame:
    """One row for each member of a posting list, once per pair of blocks that its block takes part in."""
    listed = members.withColumn("in_list", F.explode("prefix")).withColumn("blocks", F.ceil(F.col("in_list.n") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = listed.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(
        F.col("in_list.post").alias("post"),
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "block",
        "id",
        "posts",
        F.transform("prefix", lambda p: p["post"]).alias("prefix"),
        "set",
    )


def _links_in_list(post: int, across: bool, rows: list) -> Iterator[tuple[int, int]]:
    """Links that connect the members of one list as far as their similarity allows."""
    ids = [r.id for r in rows]
    blocks = np.array([r.block for r in rows])
    posts = np.stack([r.posts for r in rows])
    posted = np.stack([np.isin(r.posts, r.prefix) for r in rows])
    here = int(np.flatnonzero(posts[0] == post)[0])
    sets = [None] * len(rows)
    sizes = np.array([len(r.set) // 8 for r in rows])
    group = np.arange(len(rows))

    def members(i: int) -> frozenset:
        if sets[i] is None:
            sets[i] = frozenset(np.frombuffer(rows[i].set, np.uint64).tolist())
        return sets[i]

    for i in range(len(rows) - 1):
        after = slice(i + 1, None)
        agree = posts[after] == posts[i]
        matches = agree.sum(axis=1)
        near = (matches >= LEAST_MATCHES) & (group[after] != group[i])
        near &= 100 * np.minimum(sizes[after], sizes[i]) >= SIMILAR * np.maximum(sizes[after], sizes[i])
        # A pair that shares several lists is compared in the one with the lowest coordinate.
        near &= ~(agree[:, :here] & posted[after, :here] & posted[i, :here]).any(axis=1)
        if across:
            near &= blocks[after] != blocks[i]
        found = np.flatnonzero(near)
        for j in (found[np.argsort(-matches[found], kind="stable")] + i + 1).tolist():
            if group[i] == group[j]:
                continue
            common = len(members(i) & members(j))
            if 100 * common >= SIMILAR * (sizes[i] + sizes[j] - common):
                group[group == group[j]] = group[i]
                yield max(ids[i], ids[j]), min(ids[i], ids[j])


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go through rows sorted by list."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for (post, low, high), members in groupby(rows, key=lambda r: (r.post, r.low, r.high)):
        listed = list(members)
        if len(listed) > 1:
            found = list(_links_in_list(post, low != high, listed))
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])


def group_near_duplicates(docs: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``identity``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, and the document
    with that id is kept. A text without words has no shingles and stands alone.
    Ids are integers; rows that repeat an id share its fate, and a row without
    an id is not linked and is kept.
    """
    source = docs.select(F.col(identity).cast("long").alias("id"), F.col(text).alias("text"))
    described = saved(source.select("id", describe("text").alias("d")).select("id", "d.*"), "signatures")
    linkable = described.where(F.col("id").isNotNull() & F.col("same").isNotNull())
    classes = linkable.groupBy("same").agg(F.min("id").alias("first"))
    firsts = saved(linkable.join(classes, "same").select("id", "first"), "classes")
    postings = saved(
        _postings(described.select("id", "posts").join(firsts.where("id = first").select("id").distinct(), "id").dropDuplicates(["id"])),
        "postings",
    )
    sets = source.join(keys_to_join(postings.select("id")), "id").select("id", shingle_set("text").alias("set"))
    members = postings.join(described.select("id", "posts").dropDuplicates(["id"]), "id").join(sets, "id")
    lists = _in_lists(members).repartition("post", "low", "high").sortWithinPartitions("post", "low", "high", "id")
    links = saved(lists.mapInPandas(_links, "a long, b long"), "links")
    least = least_members(links)
    by_class = firsts.join(least.select(F.col("a").alias("first"), "b"), "first", "left").select("id", F.coalesce("b", "first").alias("least"))
    grouped = described.select("id", "n_shingles").join(by_class.dropDuplicates(["id"]), "id", "left")
    component = F.coalesce("least", "id")
    return grouped.select(F.col("id").alias(identity), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose group keeps another document."""
    extra = saved(group_near_duplicates(docs, identity, text).where(~F.col("kept")).select(identity).distinct(), "extra-copies")
    return docs.join(keys_to_join(extra), identity, "left_anti").select(docs.columns)
