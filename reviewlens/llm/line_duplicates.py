"""Delete passages of words that repeat across or within documents.

A passage is a run of at least ``least_words`` words, wherever in a line it
begins or ends; how its words are spaced and broken into lines doesn't matter.
Its windows are the runs of exactly ``least_words`` words.

Texts are winnowed: every window selects its word with the smallest hash, so equal
windows select the same word, and the short run of words that begins there is their
fingerprint. Neighbouring windows that select the same word form a unit.

Only fingerprints that occur at two or more places are followed up. A match is
extended from the fingerprint to both sides: first over all words of the unit, and
where these differ window by window, which finds where it begins and ends. The
first occurrence of a window stays, and the words of all later ones are deleted.
What is deleted always remains in an earlier place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import WORD, keys_to_join, saved

SPACES = " \t\n\x0b\f\r"
#: Words of a fingerprint.
FINGERPRINT_WORDS = 8
#: Windows select among words whose hash is a multiple of this power of two, if they have one.
SPACING = 8
#: A selected word is compared with so many others on either side. Past that a window may
#: select two words, which costs time but misses nothing.
NEIGHBOURS = 12
#: Length of a word's hash in hexadecimal digits.
HASH_BYTES = 16
#: Low bits of a candidate, which hold its place; its hash is above them.
PLACE = (1 << 31) - 1


def _key(identity: str, text: str) -> Column:
    """Identifies a document also where ids are missing or repeat with another text."""
    return F.xxhash64(F.col(identity), F.col(text))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not for every element that ``use`` goes through."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: str) -> Column:
    return F.split(F.trim(F.col(text), F.lit(SPACES)), r"[\x20\x09-\x0D]+", -1)


def _word_hashes(text: str) -> Column:
    return F.transform(_words(text), lambda word: F.xxhash64(word))


def _packed(words: Column) -> Column:
    """The hashes of a text's words as one binary, HASH_BYTES each: a run of them is cut out much faster than from an array."""
    # With the highest bit set, each has all 16 digits.
    return F.array_join(F.transform(words, lambda word: F.hex(word.bitwiseOR(-(1 << 63)))), "").cast("binary")


def _hash(packed: Column, start: Column, length: Column) -> Column:
    return F.xxhash64(F.substring(packed, start * HASH_BYTES + 1, length * HASH_BYTES))


def _smaller(candidates: Column, value: Column, i: Column, step: int) -> Column:
    """The place of the nearest candidate with a smaller value before (step -1) or after (1) number ``i``; null if none is near."""
    near = None
    for k in range(1, NEIGHBOURS + 1):
        other = F.get(candidates, i + step * k)
        near = F.when(other < value, other) if near is None else near.when(other < value, other)
    return near.bitwiseAND(PLACE).cast("int")


def _units(words: Column, packed: Column, least_words: int) -> Column:
    """All units of a text, given the hashes of its words, also packed: first and last word at which a window begins, fingerprint, and hash of all words."""
    around = min(FINGERPRINT_WORDS, least_words)
    reach, end = least_words - around, F.size(words) - least_words

    def run(first: Column, last: Column, at: Column, length: int) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), at.alias("at"), F.lit(length).alias("length"))

    def unit(r: Column) -> Column:
        content = _hash(packed, r["first"], r["last"] - r["first"] + least_words)
        return F.struct(r["first"].alias("first"), r["last"].alias("last"), _hash(packed, r["at"], r["length"]).alias("fingerprint"), content.alias("content"))

    def selected(candidates: Column) -> Column:
        def windows(value: Column, i: Column) -> Column:
            at = value.bitwiseAND(PLACE).cast("int")
            first = F.greatest(at - reach, _smaller(candidates, value, i, -1) + 1, F.lit(0))
            last = F.least(at, _smaller(candidates, value, i, 1) - reach - 1, end)
            return run(first, last, at, around)

        return F.filter(F.transform(candidates, windows), lambda r: r["first"] <= r["last"])

    def without_candidate(candidates: Column) -> Column:
        """Windows between two distant candidates are units by themselves."""

        def windows(value: Column, i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(candidates, i - 1).bitwiseAND(PLACE).cast("int") + 1)
            last = F.least(value.bitwiseAND(PLACE).cast("int") - reach - 1, end)
            return F.when(start <= last, F.transform(F.sequence(start, last), lambda s: run(s, s, s, least_words)))

        beyond = (F.size(words) + least_words).cast("long")
        return F.flatten(F.array_compact(_once(F.array_append(candidates, beyond), lambda c: F.transform(c, windows))))

    value = lambda word, i: F.shiftleft(F.shiftrightunsigned(word, 33), 31).bitwiseOR(i.cast("long"))
    candidates = F.array_compact(F.transform(words, lambda word, i: F.when(word.bitwiseAND(SPACING - 1) == 0, value(word, i))))
    return _once(candidates, lambda c: F.transform(F.concat(selected(c), without_candidate(c)), unit))


def _place() -> Column:
    return F.struct("id", "doc", "first", "last")


def _later(places: DataFrame, origins: DataFrame, by: list[str]) -> DataFrame:
    """Those of ``places`` that aren't the first with their key."""
    return places.join(origins.where("n > 1").select(*by, "origin"), by).where(_place() != F.col("origin")).select("doc", "first", "last")


def repeated_windows(docs: DataFrame, identity: str, text: str, least_words: int) -> DataFrame:
    """Per document, the runs (first, last) of words at which a window begins that was seen before.

    Documents come in the order of their ids, those without an id first.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.col(identity).cast("long").alias("id"), _key(identity, text).alias("doc"), text)
    found = lambda words: F.when(F.size(words) >= least_words, _once(_packed(words), lambda packed: _units(words, packed, least_words)))
    units = saved(texts.select("id", "doc", _once(_word_hashes(text), found).alias("units")), "passage-units")
    each = units.select("id", "doc", F.explode("units").alias("unit")).select("id", "doc", "unit.*")
    shared = units.select(F.explode("units.fingerprint").alias("fingerprint")).groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1")
    followed = saved(each.join(shared, "fingerprint", "left_semi"), "shared-units")

    first = F.min(_place()).alias("origin"), F.count("*").alias("n")
    contents = saved(followed.groupBy("fingerprint", "content").agg(*first), "unit-contents")
    whole = _later(followed, contents, ["fingerprint", "content"])

    differing = contents.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1")
    compared = contents.join(differing, "fingerprint", "left_semi").select("origin.*")
    runs = saved(compared.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs")), "compared-units")
    starts = F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))
    hashed = lambda packed: F.transform(starts, lambda s: F.struct(s.alias("first"), _hash(packed, s, F.lit(least_words)).alias("window")))
    near = texts.join(keys_to_join(runs.select("doc")), "doc", "left_semi").join(runs, "doc")
    windows = saved(near.select("id", "doc", F.explode(_once(_packed(_word_hashes(text)), hashed)).alias("at")).select("id", "doc", "at.*"), "passage-windows").withColumn("last", F.col("first"))
    single = _later(windows, windows.groupBy("window").agg(*first), ["window"])
    return whole.unionByName(single).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def _kept(runs: str, least_words: int, size: Column) -> Column:
    """The stretches (first word, word after the last) that no window beginning in ``runs`` covers; the last one ends behind the text."""
    stretch = lambda first, after: F.struct(first.alias("first"), after.alias("after"))
    none = F.array().cast("array<struct<first:int,after:int>>")

    def add(done: Column, run: Column) -> Column:
        found = F.when(run["first"] > done["end"], F.array_append(done["kept"], stretch(done["end"], run["first"]))).otherwise(done["kept"])
        return F.struct(F.greatest(done["end"], run["last"] + least_words).alias("end"), found.alias("kept"))

    last = lambda done: F.array_append(done["kept"], stretch(done["end"], size + 1))
    return F.reduce(F.array_sort(runs), F.struct(F.lit(0).alias("end"), none.alias("kept")), add, last)


def _without(text: str, runs: str, least_words: int) -> Column:
    """The text without the words of all windows that begin in ``runs``.

    Lines that lose all words go with their line break; other lines stay apart.
    """

    def join(parts: Column) -> Column:
        tokens, kept = parts["tokens"], parts["kept"]
        end = F.size(tokens) - 1
        space = lambda at: F.regexp_extract(F.get(tokens, at), r"^[\x20\x09-\x0D]*", 0)

        def gap(before: Column, at: Column) -> Column:
            """What stands between two kept words (or the ends of the text) when those from ``before`` to ``at`` go."""
            left, right = space(before), space(at)
            broken = F.array_join(F.slice(tokens, before + 2, at - before - 1), "").contains("\n")
            begins, ends = (before == 0) | left.contains("\n"), (at == end) | right.contains("\n")
            return (
                F.when(begins & ends & left.contains("\n"), F.concat(F.regexp_replace(left, r"\n[^\n]*\z", ""), right))
                .when(begins & ends, F.regexp_replace(right, r"^[^\n]*\n?", ""))
                .when(begins, left)
                .when(ends, right)
                .otherwise(F.when(broken, "\n").otherwise(right))
            )

        def piece(stretch: Column, i: Column) -> Column:
            at, before = stretch["first"], F.when(i == 0, 0).otherwise(F.get(kept, i - 1)["after"])
            word = F.ltrim(F.get(tokens, at), F.lit(SPACES))
            rest = F.array_join(F.slice(tokens, at + 2, stretch["after"] - at - 1), "")
            return F.concat(F.when(before == at, space(at)).otherwise(gap(before, at)), word, rest)

        return F.array_join(F.transform(kept, piece), "")

    # Each word with the space before it, and at the end what follows the last word.
    tokens = F.split(text, r"(?=[\x20\x09-\x0D])(?<![\x20\x09-\x0D])", -1)
    tokens = F.when(F.rtrim(F.col(text), F.lit(SPACES)) == F.col(text), F.array_append(tokens, F.lit(""))).otherwise(tokens)
    whole = _once(tokens, lambda t: F.struct(t.alias("tokens"), _kept(runs, least_words, F.size(t) - 1).alias("kept")))
    return _once(whole, join)


def _lines_with_words(text: str) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D][^\n]*+")).cast("long")


def delete_repeated_passages(docs: DataFrame, least_words: int = 50, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages removed from ``text`` and ``n_removed_lines`` added, the lines that lost all their words.

    Null texts stay null; a text of which every word repeats becomes empty. Rows
    that repeat both id and text count as one document and keep the same words.
    """
    found = saved(repeated_windows(docs, identity, text, least_words), "repeated-passages")
    found = found.select(F.col("doc").alias("_doc"), F.col("runs").alias("_repeated"))
    keyed = docs.withColumn("_doc", _key(identity, text))
    changed = keys_to_join(found.select("_doc"))
    joined = keyed.join(changed, "_doc", "left_semi").join(found, "_doc")
    cut = joined.withColumn("_lines", _lines_with_words(text)).withColumn(text, _without(text, "_repeated", least_words))
    cut = cut.withColumn("n_removed_lines", F.col("_lines") - _lines_with_words(text))
    whole = keyed.join(changed, "_doc", "left_anti").withColumn("n_removed_lines", F.lit(0).cast("long"))
    columns = [*(c for c in docs.columns if c != "n_removed_lines"), "n_removed_lines"]
    return whole.select(columns).unionByName(cut.select(columns))
