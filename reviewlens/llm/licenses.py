"""Find licence notices in documents and name their family.

Every paragraph (line) is classified by logistic regression over the words and
word pairs of known notices, with 'unknown' as a class of its own. Training
texts are made from the notices in ``NOTICES``: whole, cut short, with words
missing and inside other text. Paragraphs of the corpus that resemble no notice
stand for the unknown class. A temperature fitted on held-back examples makes
the probabilities honest. A predicted family counts only if the paragraph also
shares enough word pairs with one of the family's notices.
"""

import random
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reviewlens._pickling import ship_by_value

ship_by_value(__name__)

#: Common wordings of licence notices by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "all-rights-reserved": ["Copyright. All rights reserved.", "No part of this publication may be reproduced without permission."],
}
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)
WORDS = re.compile(r"[^\W_]+")
FOUND = "array<struct<line:int,family:string,probability:double,similarity:double>>"


@dataclass
class LicenseModel:
    """Weights by n-gram (rows) and family; the last row is the constant, the one before counts other words."""

    ngrams: list[str]
    weights: np.ndarray
    temperature: float = 1.0


def words_of(paragraph: str) -> list[str]:
    return WORDS.findall(paragraph.lower())


def pairs_of(words: list[str]) -> set[str]:
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


_PAIRS = {family: [pairs_of(words_of(n)) for n in notices] for family, notices in NOTICES.items()}


def similarity(words: list[str], family: str) -> float:
    """The largest part of a notice's word pairs that the paragraph has, or of the paragraph's that the notice has."""
    own = pairs_of(words)
    return max((len(own & p) / min(len(own), len(p)) for p in _PAIRS[family] if own), default=0.0)


def examples(others: list[str], per_notice: int = 60, seed: int = 7) -> list[tuple[list[str], int]]:
    """Training paragraphs as (words, class): varied notices, and corpus paragraphs that resemble none."""
    chance, made = random.Random(seed), []
    plain = [w for w in map(words_of, others) if w and max(similarity(w, f) for f in NOTICES) < 0.3]
    for label, family in enumerate(FAMILIES[1:], 1):
        for notice in NOTICES[family]:
            words = words_of(notice)
            made.append((words, label))
            for _ in range(per_notice):
                varied = [w for w in words if chance.random() > 0.1]
                around = chance.choice(plain)[: chance.randint(0, 12)] if plain else []
                made.append((around + varied if chance.random() < 0.5 else varied + around, label))
    return made + [(w, 0) for w in plain]


class Classifier:
    def __init__(self, model: LicenseModel):
        self.model = model
        self.index = {g: i for i, g in enumerate(model.ngrams)}

    def features(self, words: list[str]) -> np.ndarray:
        """Which known n-grams a paragraph has, the log of its number of other words, and a constant."""
        x = np.zeros(len(self.index) + 2)
        known = [w in self.index for w in words]
        x[[self.index[w] for w, k in zip(words, known) if k]] = 1
        for i in range(len(words) - 1):
            if known[i] and known[i + 1] and (at := self.index.get(f"{words[i]} {words[i + 1]}")) is not None:
                x[at] = 1
        x[-2], x[-1] = np.log1p(len(words) - sum(known)), 1
        return x

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """Family, its probability, and the similarity to its nearest notice."""
        words = words_of(paragraph)
        logits = self.features(words) @ self.model.weights / self.model.temperature
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        return FAMILIES[best], float(odds[best] / odds.sum()), similarity(words, FAMILIES[best]) if best else 0.0

    def scan(self, text: str | None, least_probability: float, least_similarity: float) -> list[tuple[int, str, float, float]]:
        found = []
        for line, paragraph in enumerate(text.split("\n") if text else []):
            family, probability, similar = self.classify(paragraph)
            if family != UNKNOWN and probability >= least_probability and similar >= least_similarity:
                found.append((line, family, probability, similar))
        return found


def _fit(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Multinomial logistic regression by accelerated gradient steps; every class weighs the same."""
    w = previous = np.zeros((x.shape[1], classes))
    share = 1 / np.maximum(np.bincount(y, minlength=classes), 1)[y]
    share /= share.sum()
    rate = 1 / (0.5 * (share * (x**2).sum(axis=1)).sum() + penalty)
    for step in range(1, steps + 1):
        ahead = w + (step - 1) / (step + 2) * (w - previous)
        p = np.exp((z := x @ ahead) - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(y)), y] -= 1
        previous, w = w, ahead - rate * (x.T @ (p * share[:, None]) + penalty * ahead)
    return w


def train(paragraphs: list[str]) -> LicenseModel:
    """Fit and calibrate on notices and on a sample of corpus paragraphs; one in five examples is held back for the temperature."""
    made = examples(paragraphs)
    notices = [words_of(n) for family in NOTICES.values() for n in family]
    ngrams = sorted(Counter(g for w in notices for g in (*w, *pairs_of(w))))
    blank = Classifier(LicenseModel(ngrams, np.zeros((0, 0))))
    x, y = np.array([blank.features(w) for w, _ in made]), np.array([c for _, c in made])
    held = np.arange(len(y)) % 5 == 4
    weights = _fit(x[~held], y[~held], len(FAMILIES))

    def loss(temperature: float) -> float:
        z = x[held] @ weights / temperature
        z -= z.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), y[held]]))

    return LicenseModel(ngrams, weights, min((0.1 * 1.25**i for i in range(20)), key=loss))


def sample_paragraphs(docs: DataFrame, most: int = 4000, text: str = "text") -> list[str]:
    """About ``most`` paragraphs for the unknown class, chosen by hash from about as many documents."""
    part = int(1_000_000 * min(1.0, most / max(1, docs.count())))
    chosen = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < part)
    one = F.split(text, "\n", -1)
    picked = chosen.select(F.get(one, F.pmod(F.xxhash64(text), F.size(one)).cast("int")).alias("p"))
    return [r[0] for r in picked.where(F.length("p") > 0).select(F.substring("p", 1, 2000)).collect()]


def _scanner(model: Broadcast, least_probability: float, least_similarity: float) -> Callable[[Column], Column]:
    classifiers: list[Classifier] = []

    @pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        if not classifiers:
            classifiers.append(Classifier(LicenseModel(*model.value)))
        names = ("line", "family", "probability", "similarity")
        return pd.Series([[dict(zip(names, f)) for f in classifiers[0].scan(t, least_probability, least_similarity)] for t in texts])

    return scan


def find_licenses(
    docs: DataFrame, model: LicenseModel, text: str = "text", least_probability: float = 0.5, least_similarity: float = 0.6
) -> DataFrame:
    """Add ``licenses``: the notices of every document with line number, family, probability and similarity.

    Null and empty texts, and texts without a notice, have an empty list.
    """
    scan = _scanner(docs.sparkSession.sparkContext.broadcast(astuple(model)), least_probability, least_similarity)
    return docs.withColumn("licenses", scan(F.col(text)))
