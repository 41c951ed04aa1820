"""Quality rules over whole documents, compiled into one projection.

``RULES`` is a table of thresholds over named measures. :func:`apply_rules`
turns it into one boolean column, so rules are added or tuned without touching
the code that measures texts. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import WORD

#: Frequent function words of English, French, German and Spanish; ordinary prose has some of them.
STOP_WORDS = (
    "the be to of and that have with in is "
    "le la les de des et un une est que "
    "der die das und ist ein eine den zu von "
    "el los las y en una por del con no"
).split()

#: Measure: (least, most) allowed value; None leaves a side open.
RULES: dict[str, tuple[float | None, float | None]] = {
    "n_words": (50, None),
    "mean_word_length": (2.0, 15.0),
    "symbols_per_word": (None, 0.1),
    "stop_words": (2, None),
    "share_dup_lines": (None, 0.3),
    "share_repeat_words": (None, 0.5),
    "share_bullet_lines": (None, 0.9),
    "share_ellipsis_lines": (None, 0.3),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text, the first time included.

    Windows are sorted by hash, so equal ones stand next to each other: n log n
    for a text of n words.
    """

    def marked(windows: Column) -> Column:
        same = lambda i, j: F.get(windows, i)["hash"].eqNullSafe(F.get(windows, j)["hash"])
        repeated = F.filter(windows, lambda w, i: same(i, i - 1) | same(i, i + 1))
        covered = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
        return F.size(F.array_distinct(covered))

    def windows(w: Column) -> Column:
        each = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")),
        )
        return F.sort_array(each)

    return let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(let(windows(w), marked)))


def _dup_lines(lines: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(lines, lambda x: x.rlike(WORD)), lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every whole text; null and empty texts measure 0 everywhere.

    Columns of ``docs`` that have the name of a measure are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    lines = F.split(body, "\n", -1)
    stops = F.array(*(F.lit(w) for w in STOP_WORDS))
    counts = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_intersect(F.transform(w, F.lower), stops)).cast("long").alias("stop_words"),
        ),
    )
    by_line = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            _dup_lines(x).cast("long").alias("n_dup_lines"),
            F.size(F.filter(x, lambda y: y.rlike(r"^\s*[-*•]"))).cast("long").alias("n_bullet_lines"),
            F.size(F.filter(x, lambda y: y.rlike(r"(\.\.\.|…)\s*$"))).cast("long").alias("n_ellipsis_lines"),
        ),
    )
    symbols = F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))
    found = docs.withColumns({"_words": counts, "_lines": by_line, "n_symbols": symbols.cast("long")})
    parts = {c: F.col(f"_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words", "stop_words")}
    parts |= {c: F.col(f"_lines.{c}") for c in ("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines")}
    flat = found.withColumns(parts).drop("_words", "_lines")
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    return flat.withColumns(
        {
            "mean_word_length": F.coalesce(per_word("word_chars"), F.lit(0.0)),
            "symbols_per_word": F.coalesce(per_word("n_symbols"), F.lit(0.0)),
            "share_repeat_words": F.coalesce(per_word("n_repeat_words"), F.lit(0.0)),
            "share_dup_lines": F.col("n_dup_lines") / F.col("n_lines"),
            "share_bullet_lines": F.col("n_bullet_lines") / F.col("n_lines"),
            "share_ellipsis_lines": F.col("n_ellipsis_lines") / F.col("n_lines"),
        }
    )


def passes(rules: Mapping[str, tuple[float | None, float | None]]) -> Column:
    """The threshold table as one condition."""
    bounds = [F.col(m) >= low for m, (low, _) in rules.items() if low is not None]
    bounds += [F.col(m) <= high for m, (_, high) in rules.items() if high is not None]
    condition = F.lit(True)
    for bound in bounds:
        condition = condition & bound
    return condition


def apply_rules(docs: DataFrame, rules: Mapping = RULES, text: str = "text") -> DataFrame:
    """Add all measures and ``passed``: whether the document meets every rule."""
    return measure(docs, text).withColumn("passed", passes(rules))
