"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

A benchmark item counts as leaked where ``window`` consecutive words of it occur
in a document; an item with fewer words counts as a whole. All windows are
searched for at once. The search looks at pairs of neighbouring words: a shift
table says how far it may move on from a pair without missing a window, which
for a pair that no window holds is almost a whole window. Where the shift is 0,
the windows that end with that pair are compared word by word.

The search tables hold the benchmark, not the corpus. A benchmark of more than
``BLOCK_WORDS`` words is searched in blocks, one pass each, so the memory of a
task stays bounded for any benchmark.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reviewlens._pickling import ship_by_value
from reviewlens.llm.tables import saved

ship_by_value(__name__)

#: A million words of benchmark text take about 500 MB as search tables.
BLOCK_WORDS = 1_000_000
#: Bytes that are not part of a word become spaces, and A-Z lower case. All bytes of non-ASCII characters are word bytes.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))

FOUND = "n_words long, hits array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_FOLD).split(b" ") if text else []


class PatternSearch:
    """Wu-Manber tables for word patterns of at least ``shortest`` words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], shortest: int):
        self.patterns, self.shortest = patterns, shortest
        self.block = min(2, shortest)
        #: How far to move on from a block of words; blocks not in here let the search skip ``most`` words.
        self.shift: dict = {}
        self.most = shortest - self.block + 1
        #: Patterns by the block that ends their first ``shortest`` words.
        self.ending: dict = defaultdict(list)
        for p in patterns:
            for end in range(self.block, shortest + 1):
                key = self._key(p, end)
                self.shift[key] = min(self.shift.get(key, self.most), shortest - end)
            self.ending[self._key(p, shortest)].append(p)

    def _key(self, words, end: int):
        return (words[end - 2], words[end - 1]) if self.block == 2 else words[end - 1]

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Every place where a pattern begins in ``words``, with the pattern."""
        end, n, pairs = self.shortest, len(words), self.block == 2
        shift, most = self.shift.get, self.most
        while end <= n:
            key = (words[end - 2], words[end - 1]) if pairs else words[end - 1]
            move = shift(key, most)
            if move:
                end += move
                continue
            start = end - self.shortest
            for p in self.ending[key]:
                if words[start] == p[0] and tuple(words[start : start + len(p)]) == p:
                    yield start, p
            end += 1


def item_windows(words: list[bytes], window: int) -> Iterator[tuple[bytes, ...]]:
    """All runs of ``window`` words, or the whole if it is shorter; nothing without words."""
    if words:
        for i in range(max(1, len(words) - window + 1)):
            yield tuple(words[i : i + window])


def build_searches(items: Iterable[tuple[str, str]], window: int) -> list[PatternSearch]:
    """One search for full windows, and one for each length of shorter items: a short pattern would shorten all skips."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        for p in item_windows([w for w in words_of(text) if w], window):
            by_length[len(p)][p].add(item)
    return [PatternSearch(dict(patterns), n) for n, patterns in by_length.items()]


def find_items(text: str | None, searches: list[PatternSearch]) -> tuple[int, list[int], list[str]]:
    """Number of words, the hit words as [begin, end, begin, end, ...], and the items with occurrences."""
    words = [w for w in words_of(text) if w]
    spans, items = [], set()
    for search in searches:
        for start, pattern in search.occurrences(words):
            spans.append((start, start + len(pattern)))
            items |= search.patterns[pattern]
    merged: list[int] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [begin, end]
    return len(words), merged, sorted(items)


def _searcher(items: Broadcast, window: int) -> Callable[[Column], Column]:
    """A function that searches a text column for broadcast items; each task builds the search tables once."""
    searches: list[PatternSearch] = []

    @pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        if not searches:
            searches.extend(build_searches(items.value, window))
        return pd.DataFrame([find_items(t, searches) for t in texts], columns=["n_words", "hits", "items"])

    return search


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of at most ``BLOCK_WORDS`` words (or one item)."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        n = row[1].count(" ") + 1
        if block and size + n > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0] or "", row[1]))
        size += n
    yield block


def _positions(hits: Column) -> Column:
    """Positions of all words between the begins and ends in ``hits``."""
    pairs = F.filter(F.sequence(F.lit(0), F.size(hits)), lambda i: (i % 2 == 0) & (i < F.size(hits)))
    return F.flatten(F.transform(pairs, lambda i: F.sequence(F.get(hits, i), F.get(hits, i + 1) - 1)))


def _merge(passes: list[str]) -> dict[str, Column]:
    """Combine the findings of several passes over one text."""
    found = [F.col(p) for p in passes]
    hit = F.array_distinct(F.concat(*(_positions(f["hits"]) for f in found)))
    items = F.array_sort(F.array_distinct(F.concat(*(f["items"] for f in found))))
    return {"n_words": found[0]["n_words"], "n_hit": F.size(hit).cast("long"), "items": items}


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside occurrences) and ``items`` (ids found, as sorted strings) to every document.

    Null and empty texts have no words, neither in documents nor in the
    benchmark. Items without an id are reported as ''. Existing columns with
    these names are replaced.
    """
    sc = docs.sparkSession.sparkContext
    passes = []
    for block in _blocks(benchmark, item, item_text):
        if passes:
            docs = saved(docs, "searched")  # one block at a time in a task's memory
        search = _searcher(sc.broadcast(block), window)
        name = f"_found_{len(passes)}"
        docs = docs.withColumn(name, search(F.col(text)))
        passes.append(name)
    return docs.withColumns(_merge(passes)).drop(*passes)


def contaminated(per: int = 20) -> Column:
    """Whether at least one word in ``per`` belongs to benchmark passages."""
    return (F.col("n_hit") > 0) & (F.lit(per) * F.col("n_hit") >= F.col("n_words"))
