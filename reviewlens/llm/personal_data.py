"""Find personal data in texts with patterns and weakly supervised candidates.

Emails, IP addresses, card and phone numbers are found by pattern and checked
(value ranges, Luhn digits, lengths). What else may be personal, such as a
password after its name, has no reliable pattern. For these candidates three
labelers vote, each of them often silent or wrong: the candidate's shape, a
gazetteer of the word before it, and the punctuation around it. Expectation
maximisation estimates from their agreement alone how reliable each labeler is
and how likely each candidate is personal. On these estimates a naive Bayes
classifier over finer features is trained, which decides.

Texts are handled by Spark's own functions throughout. Only counts of vote and
feature combinations, a few hundred rows at most, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL, DOMAIN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Possessive quantifiers and the look behind keep the search linear on long runs without changing what is found.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{DOMAIN}++(?:\.{DOMAIN}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = r"(?<![\w.%+@-])(?=[A-Za-z_.%+@-]{0,40}[0-9])[\w.%+@-]{8,}+"
#: Words that name private values, and words that name public numbers.
PRIVATE_WORDS = "password passwd passwort contraseña pwd pin secret token key login account konto compte cuenta iban ssn passport phone tel".split()
PUBLIC_WORDS = "version page figure table section chapter item isbn doi issue volume year seite kapitel página capítulo".split()
SILENT = 2


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""

    def value(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda v: F.when(F.length(_digits(v)).between(12, 19), _luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as (start, end, value), in code points with ``end`` exclusive.

    Splitting at the matches gives the text between them, and so their places.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        found = F.array_append(state["found"], F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))
        return F.struct(end.alias("at"), found.alias("found"))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(
        values, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap"))
    )
    places = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])
    return F.when(text.rlike(pattern), places).otherwise(none)


def base_spans(text: Column) -> Column:
    """Checked matches of all patterns as (start, rank, end, kind), by start and then by kind as listed."""

    def of_kind(rank: int, kind: str) -> Column:
        right = F.filter(located(text, PATTERNS[kind]), lambda s: CHECKS[kind](s["value"]))
        return F.transform(
            right, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    return F.sort_array(F.concat(*(of_kind(rank, kind) for rank, kind in enumerate(PATTERNS))))


def _votes(text: Column, span: Column) -> Column:
    """The labelers' votes (1 personal, 0 not, 2 silent) on a candidate, and finer features for the classifier."""
    value = span["value"]
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    word = F.lower(F.regexp_extract(before, r"(\p{L}+)[^\p{L}]*$", 1))
    digits = F.length(_digits(value))
    letters = F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
    vote = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(SILENT)
    return F.struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        vote((digits >= 4) & (letters >= 4), (letters == 0) | (digits <= 1)).alias("shape"),
        vote(word.isin(PRIVATE_WORDS), word.isin(PUBLIC_WORDS)).alias("gazetteer"),
        vote(before.rlike("[=:]\\s*[\"']?$"), before.rlike(r"[\p{L},.]\s$")).alias("context"),
        F.least(F.lit(4), F.floor(F.length(value) / 8)).cast("int").alias("length"),
        F.floor(3.99 * digits / F.length(value)).cast("int").alias("digits"),
    )


LABELERS = ("shape", "gazetteer", "context")
FEATURES = (*LABELERS, "length", "digits")


def mark(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` (checked pattern matches) and ``candidates`` (with votes, none inside a base span); null texts have none."""
    body = F.coalesce(F.col(text), F.lit(""))
    marked = docs.withColumn("base", base_spans(body))
    apart = F.filter(
        located(body, CANDIDATE), lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    )
    return marked.withColumn("candidates", F.transform(apart, lambda c: _votes(body, c)))


def estimate(counts: Iterable[tuple[tuple[int, ...], int]], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that candidates with given votes are personal, by expectation maximisation.

    Labelers start out as right more often than wrong. They are taken to err
    independently of each other.
    """
    votes = defaultdict(int)
    for pattern, n in counts:
        votes[pattern] += n
    labelers = range(len(next(iter(votes), ())))
    agree = {1: {1: 0.6, 0: 0.1, SILENT: 0.3}, 0: {1: 0.1, 0: 0.6, SILENT: 0.3}}
    reliability = {(i, c): dict(agree[c]) for i in labelers for c in (0, 1)}
    share, personal = 0.5, {}
    for _ in range(rounds):
        for pattern in votes:
            yes, no = share, 1 - share
            for i in labelers:
                yes *= reliability[i, 1][pattern[i]]
                no *= reliability[i, 0][pattern[i]]
            personal[pattern] = yes / (yes + no)
        total = {1: sum(n * personal[p] for p, n in votes.items()), 0: sum(n * (1 - personal[p]) for p, n in votes.items())}
        share = (total[1] + 1) / (total[0] + total[1] + 2)
        for i, c in reliability:
            for v in (0, 1, SILENT):
                seen = sum(n * (personal[p] if c else 1 - personal[p]) for p, n in votes.items() if p[i] == v)
                reliability[i, c][v] = (seen + agree[c][v]) / (total[c] + 1)
    return personal


def train_classifier(marked: DataFrame) -> dict[str, dict[int, float]]:
    """Log odds by feature value of a naive Bayes classifier, trained on the estimates for all candidates."""
    each = marked.select(F.explode("candidates").alias("c")).select("c.*")
    rows = [(tuple(r[f] for f in FEATURES), r["count"]) for r in each.groupBy(*FEATURES).count().collect()]
    personal = estimate((values[: len(LABELERS)], n) for values, n in rows)
    weight = {c: defaultdict(lambda: 1.0) for c in (0, 1)}
    for values, n in rows:
        p = personal[values[: len(LABELERS)]]
        for key in (("", 0), *zip(FEATURES, values)):
            weight[1][key] += n * p
            weight[0][key] += n * (1 - p)
    prior = math.log(weight[1]["", 0] / weight[0]["", 0])
    odds: dict[str, dict[int, float]] = {"": {0: prior}}
    for name, value in set(weight[1]) - {("", 0)}:
        odds.setdefault(name, {})[value] = math.log(weight[1][name, value] / weight[0][name, value]) - prior
    return odds


def add_spans(marked: DataFrame, classifier: dict[str, dict[int, float]], least: float = 0.9) -> DataFrame:
    """Add ``spans``: the base spans and the candidates that are personal with a probability of ``least``, as 'credential'."""

    def log_odds(c: Column) -> Column:
        total = F.lit(classifier[""][0])
        for name in FEATURES:
            weight = F.lit(0.0)
            for value, w in sorted(classifier.get(name, {}).items()):
                weight = F.when(c[name] == value, w).otherwise(weight)
            total = total + weight
        return total

    chosen = F.filter("candidates", lambda c: log_odds(c) >= math.log(least / (1 - least)))
    extra = F.transform(
        chosen,
        lambda c: F.struct(
            c["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), c["end"].alias("end"), F.lit("credential").alias("kind")
        ),
    )
    return marked.withColumn("spans", F.sort_array(F.concat("base", extra)))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
