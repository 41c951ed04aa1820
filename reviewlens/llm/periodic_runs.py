"""Find stretches of text that repeat with a fixed period, such as looped phrases, and keep one period of each.

A run is a stretch of words in which words ``period`` places apart are equal, for
at least ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words, and which can't be
extended. Every word of a run therefore occurs ``LEAST_PERIODS`` times in it. Words
that are rarer than that within their segment (at first, the whole text) can't
belong to a run, so they split it. The pieces are counted anew and split again
until none has such a word. Hardly anything of ordinary text survives this, and
only what does is compared with itself at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from reviewlens._pickling import ship_by_value

ship_by_value(__name__)

LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Characters of text that a task holds as words at once; a longer text is taken alone.
CHUNK = 4_000_000


def frequent_segments(codes: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the segments in which every word is frequent enough for a run.

    ``codes`` are the words of several texts in a row, ``texts`` says which text each belongs to.
    """
    at, segment = np.arange(len(codes)), texts
    while len(at):
        words, _ = pd.factorize(segment * np.int64(codes.max() + 1) + codes[at])
        rare = np.bincount(words)[words] < LEAST_PERIODS
        split = np.bincount(segment, weights=rare) > 0
        whole = at[~split[segment]]
        if len(whole):
            of = segment[~split[segment]]
            first = np.flatnonzero(np.diff(of, prepend=-1))
            yield from zip(whole[first].tolist(), (whole[np.append(first[1:], len(whole)) - 1] + 1).tolist())
        left = split[segment] & ~rare
        at, before = at[left], segment[left]
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(before, prepend=-1) != 0)) - 1
        enough = (np.bincount(segment) >= LEAST_WORDS)[segment] if len(at) else np.zeros(0, bool)
        at, segment = at[enough], np.unique(segment[enough], return_inverse=True)[1]


def _equal_until(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of two arrays are equal."""
    done, block = 0, 64
    while done < min(len(a), len(b)):
        differ = np.flatnonzero(a[done : done + block] != b[done : done + block][: len(a) - done])
        if len(differ):
            return done + int(differ[0])
        done, block = done + block, 2 * block
    return min(len(a), len(b))


def runs_in(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    A run of period q holds ``LEAST_PERIODS`` multiples of q, at which it has equal
    words, so lag q is compared in full only around such places. All lags together
    look at n log n places. A stretch that also has a smaller period was found at
    that lag with the same ends.
    """
    n, found = len(codes), {}
    inside = np.full(n, -1)
    ends, periods = [], []
    for lag in range(1, n // LEAST_PERIODS + 1):
        marks = codes[::lag]
        same = marks[1:] == marks[:-1]
        same = same[:-2] & same[1:-1] & same[2:]
        if not same.any():
            continue
        places = np.flatnonzero(same) * lag
        if found:
            known = inside[places]
            ended, period = np.array(ends)[known], np.array(periods)[known]
            places = places[(known < 0) | (lag % period != 0) | (places + lag >= ended)]
        done = -1
        for place in places.tolist():
            if place <= done:
                continue
            done = place + _equal_until(codes[place : n - lag], codes[place + lag :])
            start = place - _equal_until(codes[:place][::-1], codes[lag : place + lag][::-1])
            end = done + lag
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * lag) and (start, end) not in found:
                found[start, end] = lag
                inside[start:end] = len(ends)
                ends.append(end)
                periods.append(lag)
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def _collapse(texts: list[str | None]) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text, and its words without the repeats."""
    split = [t.encode().split() if t else [] for t in texts]
    sizes = np.array([len(words) for words in split])
    begins = np.cumsum(sizes) - sizes
    runs = [[] for _ in texts]
    if sizes.sum():
        flat = np.empty(sizes.sum(), dtype=object)
        flat[:] = [word for words in split for word in words]
        codes, _ = pd.factorize(flat)
        for start, end in frequent_segments(codes, np.repeat(np.arange(len(texts)), sizes)):
            of = int(np.searchsorted(begins, start, side="right")) - 1
            runs[of] += [(int(start - begins[of]) + s, length, period) for s, length, period in runs_in(codes[start:end])]
    for words, own in zip(split, runs):
        if own:
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield [dict(zip(("start", "length", "period"), run)) for run in sorted(own)], b" ".join(words).decode()


_RUN = T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("period", T.LongType())


@pandas_udf(T.StructType().add("runs", T.ArrayType(_RUN)).add("collapsed", T.StringType()))
def _collapsed(texts: pd.Series) -> pd.DataFrame:
    chunks = texts.str.len().fillna(0).cumsum() // CHUNK
    rows = [row for _, part in texts.groupby(chunks) for row in _collapse(part.tolist())]
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (first word, length and period in words, by start) and ``collapsed``, the text with one period of each run.

    Words are separated by ASCII white space and compared exactly; ``collapsed``
    joins them by single spaces. A null, empty or wordless text has no runs and
    collapses to the empty string. Other columns stay; earlier ones of the two
    names are replaced. Every row is treated alone, so repeated rows give equal
    results.
    """
    found = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")), _collapsed(F.col(text)).alias("_found"))
    return found.select(*(F.col(f"`{c}`") for c in found.columns if c != "_found"), "_found.runs", "_found.collapsed")
