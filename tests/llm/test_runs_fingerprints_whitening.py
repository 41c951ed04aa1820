"""Periodic runs, fingerprints and whitening against brute force on small tables. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import fingerprints, periodic_runs, whitening


def runs_by_definition(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[at : end + q]
            if end > at and len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((at, len(run), q))
            at = max(end, at + 1)
    return sorted(found)


def looped(seed: int) -> str:
    """Loops of random phrases over few words, whole and cut off, with other words between them."""
    chance, words = random.Random(seed), []
    for _ in range(chance.randint(0, 5)):
        phrase = [chance.choice("abcde"[: chance.randint(1, 5)]) for _ in range(chance.randint(1, 6))]
        words += (phrase * 9)[: chance.randint(1, 9 * len(phrase))]
        words += [chance.choice("abxyz") for _ in range(chance.randint(0, 4))]
    return " ".join(words)


def test_runs_equal_the_definition(spark):
    odd = [None, "", " \n\t", "a", "a a a a a", "a\ta\na  a a a", "é é é é é é é", "no loop in here"]
    texts = odd + [looped(i) for i in range(1500)] + ["x y z " * 20_000 + "end"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, runs string")
    result = periodic_runs.collapse_runs(docs)
    assert result.columns == ["doc_id", "text", "runs", "collapsed"] and result.count() == len(texts) + 1
    for r in result.collect():
        words = (r.text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        want = runs_by_definition(words) if len(words) < 1000 else [(0, 60_000, 3)]
        assert [tuple(x) for x in r.runs] == want
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []


def test_runs_next_to_and_over_each_other():
    codes = [0, 1, 2] * 300 + [0, 1, 2, 3] * 300 + [0] * 500
    assert len(runs_by_definition(codes)) == 3
    assert periodic_runs.runs_in(np.array(codes)) == runs_by_definition(codes)


def prose(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return [f"w{chance.randint(0, 5000)}" for _ in range(n)]


def test_fingerprints_estimate_likeness(spark):
    base = prose(1, 600)
    edited = base[:400] + prose(2, 200)
    texts = [" ".join(base), "  ".join(base), " ".join(edited), " ".join(prose(3, 600)), None, "", "\n", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.withColumn("f", fingerprints.fingerprint("text")).withColumn("hex", fingerprints.as_text(F.col("f")))
    first = found.where("doc_id = 0").select(F.col("f").alias("base"))
    rows = found.crossJoin(first).withColumn("near", fingerprints.likeness(F.col("f"), F.col("base"))).orderBy("doc_id").collect()
    assert rows[0].hex == rows[1].hex and len(rows[0].hex) == 64 and rows[0].near == 1
    assert rows[2].near == pytest.approx(2 / 3, abs=0.2) and rows[3].near < 0.3
    assert rows[4].hex == rows[5].hex == rows[6].hex == "0" * 64 != rows[7].hex


@pytest.mark.parametrize("radius", [3, 7, 12])
def test_search_finds_all_within_the_radius(spark, radius):
    chance = np.random.default_rng(radius)
    near = chance.integers(-(2**63), 2**63, (8, 4))
    rows = []
    for i in range(400):
        flips = np.zeros(256, np.uint8)
        flips[chance.choice(256, chance.integers(0, 2 * radius), replace=False)] = 1
        rows.append((i, (near[i % 8] ^ np.packbits(flips).view(np.int64)).tolist()))
    rows += [(400, rows[3][1]), (401, None)]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint array<long>")
    got = {tuple(r[0]): r[1] for r in fingerprints.count_near(table, table.where("doc_id % 20 = 0"), radius).collect()}
    every = np.array([r[1] for r in rows if r[1]])
    for i in range(0, 401, 20):
        apart = np.bitwise_count((every ^ np.array(rows[i][1])).view(np.uint64)).sum(axis=1)
        assert got[tuple(rows[i][1])] == (apart <= radius).sum()
    assert fingerprints.count_near(table.limit(0), table).count() == 0


def test_eigenvectors_match_a_dense_solver():
    chance = np.random.default_rng(4)
    for n, d in ((300, 64), (20, 33), (50, 3), (9, 2), (5, 1)):
        x = chance.standard_normal((n, d)) * chance.uniform(0.01, 5, d)
        v = np.cov(x.T, bias=True).reshape(d, d)
        values, vectors = whitening.principal_components(v)
        want = np.linalg.eigvalsh(v)[::-1][: len(values)]
        assert len(values) == min(n - 1, d) and np.allclose(values, want, rtol=1e-9)
        assert np.abs(v @ vectors - vectors * values).max() < 1e-13 * want[0]
    for v in (np.eye(6), np.diag([3.0, 3, 2, 2, 1]), np.kron(np.eye(3), [[2.0, 1], [1, 2]]), np.ones((5, 5))):
        values, vectors = whitening.principal_components(v)
        assert np.allclose(vectors * values @ vectors.T, v, atol=1e-12)
    assert len(whitening.principal_components(np.zeros((4, 4)))[0]) == 0


def test_whitened_vectors_are_uncorrelated(spark):
    chance = np.random.default_rng(7)
    x = chance.standard_normal((5000, 12)) @ chance.standard_normal((12, 12)) + 1e6
    x[:, 3] = 7.0  # no variance
    odd = [None, [], [1.0] * 12 + [2.0], [float("nan")] * 12, [float("inf")] * 12, [None] * 12]
    rows = [(i, v, "kept") for i, v in enumerate([*x.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    model = whitening.fit(table)
    found = whitening.whiten(table, model).orderBy("vec_id").collect()
    assert model.n == 5000 and all(r.whitened is None for r in found[5000:])
    white = np.array([r.whitened for r in found[:5000]])
    assert white.shape == (5000, 11) and np.abs(np.cov(white.T, bias=True) - np.eye(11)).max() < 1e-8
    assert len(whitening.whiten(table, model, most=4).first().whitened) == 4
    empty = whitening.fit(table.limit(0))
    assert empty.n == 0 and whitening.whiten(table, empty).where("whitened is not null").count() == 0
    same = table.where("vec_id = 1").unionAll(table.where("vec_id = 1"))
    assert [len(r.whitened) for r in whitening.whiten(same, whitening.fit(same)).collect()] == [0, 0]
