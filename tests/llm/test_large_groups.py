"""Posting lists of more than one block give the same groups as brute force. All texts are made up for the test."""

import random

from reviewlens.llm import near_duplicates


def edited_copies() -> list[tuple[int, str]]:
    """Three groups of copies with a few words changed; two of the groups share a passage longer than the rest."""
    chance, texts = random.Random(3), []
    for group in range(3):
        text = [f"c{i}" for i in range(200 if group < 2 else 0)] + [f"g{group}w{i}" for i in range(120)]
        for _ in range(60):
            copy = list(text)
            for _ in range(chance.randint(0, 9)):
                copy[chance.randrange(len(copy))] = f"x{chance.random()}"
            texts.append(" ".join(copy))
    chance.shuffle(texts)
    return list(enumerate(texts))


def test_long_lists_link_the_same_documents(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rows = edited_copies()
    sets = {i: set(near_duplicates.shingles(text).tolist()) for i, text in rows}
    least = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if least[i] != least[j] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = {k: new if v == old else v for k, v in least.items()}
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == least
