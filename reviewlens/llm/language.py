"""Identify a text's language from its words, with a fall back to their letters.

A model is two tables of log frequencies per language: of whole words, and of
character n-grams within words. A known word is scored as such. An unknown word
is scored by its longest n-grams that the model knows, then by shorter ones. The
text gets the language with the highest mean score per word.
"""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reviewlens._pickling import ship_by_value

ship_by_value(__name__)

#: Also finds signs such as ² and ½, which are no letters by themselves.
LETTERS = re.compile(r"[^\W\d_]+")
#: Longest n-grams first; words are wrapped in spaces, so n-grams know where a word begins and ends.
NGRAM_LENGTHS = (5, 4, 3, 2, 1)
#: Unknown words whose scores a task keeps; beyond that it starts anew.
MEMORY = 200_000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Entries with one row of log frequencies each, a column per language."""

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    ngrams: list[str]
    ngram_scores: np.ndarray


def words_of(text: str) -> list[str]:
    return [w for w in LETTERS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def ngrams_of(word: str, n: int) -> list[str]:
    framed = f" {word} "
    return [framed[i : i + n] for i in range(len(framed) - n + 1)]


def training_words(docs: DataFrame, lang: str, text: str, sample: int, most_words: int) -> DataFrame:
    """The ``most_words`` most frequent words of each language with their counts.

    They come from about ``sample`` documents, chosen by a hash of the text.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    part = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < F.lit(int(part * 1_000_000)))
    words = chosen.select(F.col(lang).alias("lang"), F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= most_words).select("lang", "word", "count")


def _log_frequencies(counts: dict[str, Counter], languages: list[str], least: int) -> tuple[list[str], np.ndarray]:
    """All entries seen at least ``least`` times, with their smoothed log frequency by language."""
    totals = np.array([sum(counts[x].values()) + 1.0 for x in languages])
    entries = sorted({e for c in counts.values() for e, n in c.items() if n >= least})
    seen = np.array([[counts[x][e] for x in languages] for e in entries], dtype=float).reshape(len(entries), len(languages))
    return entries, np.log((seen + 0.5) / totals).astype("float32")


def train(
    docs: DataFrame, lang: str = "lang", text: str = "text", sample: int = 100_000, most_words: int = 50_000, least: int = 3
) -> LanguageModel:
    """Learn word and n-gram frequencies from labeled documents.

    The model is fitted on about ``sample`` documents and keeps ``most_words``
    words per language, so its size doesn't depend on the corpus. Rows without a
    language or text are passed over; without any other rows the model knows no
    language and every text is 'und'.
    """
    words: dict[str, Counter] = {}
    for name, word, n in training_words(docs, lang, text, sample, most_words).collect():
        words.setdefault(name, Counter())[word] = n
    languages = sorted(words)
    grams = {x: Counter() for x in languages}
    for x in languages:
        for word, n in words[x].items():
            for length in NGRAM_LENGTHS:
                for g in ngrams_of(word, length):
                    grams[x][g] += n
    return LanguageModel(languages, *_log_frequencies(words, languages, least), *_log_frequencies(grams, languages, least))


class Scorer:
    """Scores texts with one model and remembers the scores of unknown words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.words = {w: i for i, w in enumerate(model.words)}
        self.ngrams = {g: i for i, g in enumerate(model.ngrams)}
        self.unseen: dict[str, np.ndarray] = {}

    def unseen_score(self, word: str) -> np.ndarray:
        """Mean score of the word's longest known n-grams; 0 for every language if it has none."""
        for n in NGRAM_LENGTHS:
            known = [self.ngrams[g] for g in ngrams_of(word, n) if g in self.ngrams]
            if known:
                return self.model.ngram_scores[known].mean(axis=0)
        return np.zeros(len(self.model.languages), "float32")

    def score(self, text: str | None) -> tuple[str, float]:
        """The language and its probability among the known ones."""
        words = words_of(text or "")
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        at = [self.words.get(w, -1) for w in words]
        total = self.model.word_scores[[i for i in at if i >= 0]].sum(axis=0, dtype="float64")
        for w in (w for w, i in zip(words, at) if i < 0):
            known = self.unseen.get(w)
            if known is None:
                if len(self.unseen) >= MEMORY:
                    self.unseen.clear()
                known = self.unseen[w] = self.unseen_score(w)
            total += known
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def identifier(model: Broadcast) -> Callable[[Column], Column]:
    """A function from a text column to (``lang_pred``, ``score``), for a broadcast model."""
    scorers: list[Scorer] = []

    @pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        if not scorers:
            scorers.append(Scorer(LanguageModel(*model.value)))
        return pd.DataFrame([scorers[0].score(t) for t in texts], columns=["lang_pred", "score"])

    return identify


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document.

    A null text, or one without a letter, is 'und' with score 0. The model is
    bounded by the parameters of :func:`train` and is broadcast.
    """
    identify = identifier(docs.sparkSession.sparkContext.broadcast(astuple(model)))
    return docs.withColumn("_found", identify(F.col(text))).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}
    ).drop("_found")
