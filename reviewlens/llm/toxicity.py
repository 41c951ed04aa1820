"""Score texts for toxicity by how well two compression dictionaries explain them.

A zstandard dictionary holds text that a compressor may refer to. One dictionary
is made of ordinary words, the other also holds word stems that set toxic documents
apart. Each word of a text, as a window with a fixed ending, is compressed with
both; toxic wording comes out shorter with the toxic dictionary, also when it is
inflected or part of a compound, because a shared stem is enough. A document's
score is a logistic function of how many of its windows gain at least a
calibrated number of bytes.
"""

import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reviewlens._pickling import ship_by_value

ship_by_value(__name__)

LETTERS = re.compile(r"[^\W\d_]+")
#: Ends every window and both dictionaries: zstandard looks for no match in the last bytes of its input.
ENDING = b" and that is where this window of the text ends "
#: Bytes of ordinary text in the dictionaries.
ORDINARY_BYTES = 12_000
#: A stem sets toxic text apart if it is this many times as frequent there,
CONTRAST = 20.0
#: and if so many standard deviations lie between that and chance.
CERTAINTY = 6.0
SHORTEST_STEM = 4
#: So many letters of a word are each followed by a check character.
CHECKED = 8
#: Gains in bytes among which the calibration chooses.
GAINS = tuple(range(1, 13))
#: Words whose gain a task remembers; beyond that it starts anew.
MEMORY = 400_000


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    least_gain: int = 1
    #: Of the features in :func:`features`, after the constant.
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)


def word_documents(sample: DataFrame, text: str, label: str, most: int) -> DataFrame:
    """For the ``most`` most widespread words, the number of documents of either class that have them."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))
    each = sample.select(F.col(label).alias("label"), F.explode(words).alias("word"))
    counts = each.groupBy("word").agg(F.count_if(F.expr("label = 1")).alias("toxic"), F.count_if(F.expr("label = 0")).alias("ordinary"))
    return counts.orderBy(F.desc("toxic"), F.desc("ordinary"), "word").limit(most)


def toxic_stems(counts: list[tuple[str, int, int]], n_toxic: int, n_ordinary: int) -> list[str]:
    """Word beginnings that are far more frequent in toxic documents than chance allows.

    The shortest beginning that qualifies stands for its longer ones, and grows
    while nearly all of its toxic words agree. Where a short one doesn't qualify,
    the longer ones are judged by themselves.
    """
    toxic, ordinary = Counter(), Counter()
    for word, t, o in counts:
        for end in range(SHORTEST_STEM, len(word) + 2):
            stem = f"{word} "[:end]
            toxic[stem] += t
            ordinary[stem] += o
    share = n_toxic / max(1, n_toxic + n_ordinary)

    def apart(stem: str) -> bool:
        chance = share * (toxic[stem] + ordinary[stem])
        often = toxic[stem] / (n_toxic + 1) >= CONTRAST * (ordinary[stem] + 0.5) / (n_ordinary + 1)
        return often and toxic[stem] - chance >= CERTAINTY * chance**0.5

    longer: dict[str, list[str]] = {}
    for stem in toxic:
        longer.setdefault(stem[:-1], []).append(stem)
    chosen: set[str] = set()
    for stem in sorted(filter(apart, toxic), key=lambda s: (len(s), s)):
        if not any(stem[:n] in chosen for n in range(SHORTEST_STEM, len(stem))):
            chosen.add(stem)
    grown = set()
    for stem in chosen:
        while (more := max(longer.get(stem, ()), key=toxic.get, default=None)) and toxic[more] > 0.9 * toxic[stem]:
            stem = more
        grown.add(stem.rstrip())
    return sorted(grown, key=lambda s: (toxic[s], s))


def spelled(word: str) -> str:
    """A word as it stands in dictionaries and windows.

    Each of its first letters is followed by a check character of all letters up
    to it, so that a stem matches only words that begin with it.
    """
    checked = (letter + chr(33 + zlib.crc32(word[: i + 1].encode("utf-8", "replace")) % 90) for i, letter in enumerate(word[:CHECKED]))
    return f" {''.join(checked)}{word[CHECKED:]}"


def make_dictionaries(counts: list[tuple[str, int, int]], n_toxic: int, n_ordinary: int) -> ToxicityModel:
    """Ordinary text is the most widespread words of ordinary documents; the toxic dictionary adds the toxic stems."""
    common = sorted(counts, key=lambda c: (c[2], c[0]))
    ordinary = "".join(spelled(w) for w, _, o in common if o).encode()[-ORDINARY_BYTES:]
    stems = "".join(map(spelled, toxic_stems(counts, n_toxic, n_ordinary))).encode()
    return ToxicityModel(ordinary + ENDING, ordinary + stems + ENDING)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=15,
        hash_log=13,
        chain_log=14,
        search_log=5,
        min_match=4,
        target_length=32,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


class Gains:
    """Bytes that the toxic dictionary saves on each word of a text."""

    def __init__(self, model: ToxicityModel):
        self.ordinary, self.toxic = _compressor(model.ordinary), _compressor(model.toxic)
        self.known: dict[str, int] = {}

    def of_word(self, word: str) -> int:
        gain = self.known.get(word)
        if gain is None:
            if len(self.known) >= MEMORY:
                self.known.clear()
            window = spelled(word).encode("utf-8", "replace") + ENDING
            gain = self.known[word] = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return gain

    def of_text(self, text: str | None) -> list[int]:
        return [self.of_word(w) for w in LETTERS.findall(text.lower())] if text else []


def features(gaining: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A constant, the log of the number of gaining windows, and their share in percent (10 at most)."""
    share = np.minimum(10.0, 100.0 * gaining / np.maximum(windows, 1))
    return np.stack([np.ones(len(gaining)), np.log1p(gaining), share], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights by Newton's method with a small penalty on all but the constant, and the mean loss."""
    w, ridge = np.zeros(x.shape[1]), penalty * np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w = w - step
        if np.abs(step).max() < 1e-8:
            break
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def _counter(model: Broadcast) -> Callable[[Column], Column]:
    """A function from a text column to the number of windows that gain at least 1, 2, ... bytes, and of all windows."""
    gains: list[Gains] = []

    @pandas_udf("array<long>")
    def count(texts: pd.Series) -> pd.Series:
        if not gains:
            gains.append(Gains(ToxicityModel(*model.value)))
        rows = []
        for text in texts:
            each = np.array(gains[0].of_text(text), dtype=int)
            rows.append(np.array([*((each >= g).sum() for g in GAINS), len(each)]))
        return pd.Series(rows)

    return count


def train(sample: DataFrame, text: str = "text", label: str = "toxic", most_words: int = 100_000) -> ToxicityModel:
    """Make dictionaries from labeled documents (label 1: toxic, 0: ordinary) and calibrate the score on them.

    ``sample`` is read twice and should be bounded; rows with another label or
    without text are passed over. Repeated texts count once. Without toxic
    documents every text gets the same low score.
    """
    known = sample.where(F.col(label).isin(0, 1) & F.col(text).isNotNull()).select(text, label).dropDuplicates([text])
    sizes = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    counts = [tuple(r) for r in word_documents(known, text, label, most_words).collect()]
    model = make_dictionaries(counts, sizes.get(1, 0), sizes.get(0, 0))
    if not sizes:
        return model
    count = _counter(sample.sparkSession.sparkContext.broadcast(astuple(model)))
    rows = known.select(F.col(label).cast("int"), count(F.col(text))).collect()
    y, found = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows], float)
    fits = {g: fit_logistic(features(found[:, i], found[:, -1]), y) for i, g in enumerate(GAINS)}
    model.least_gain = min(GAINS, key=lambda g: fits[g][1])
    model.weights = tuple(float(w) for w in fits[model.least_gain][0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every document; null and empty texts score like texts without toxic words."""
    count = _counter(docs.sparkSession.sparkContext.broadcast(astuple(model)))
    gaining, windows = F.get("_gains", F.lit(GAINS.index(model.least_gain))), F.get("_gains", F.lit(len(GAINS)))
    constant, by_log, by_share = (F.lit(w) for w in model.weights)
    share = F.least(F.lit(10.0), 100.0 * gaining / F.greatest(windows, F.lit(1)))
    margin = constant + by_log * F.log1p(gaining) + by_share * share
    return docs.withColumn("_gains", count(F.col(text))).withColumn("toxicity", 1 / (1 + F.exp(-margin))).drop("_gains")
