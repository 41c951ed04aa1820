"""Each operator on small tables with odd rows, against brute force where there is one. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import (
    decontamination,
    language,
    licenses,
    line_duplicates,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    toxicity,
)
from reviewlens.llm.tables import word_count

SCHEMA = "doc_id long, text string, source string, size string, target string, lines string"


def sentence(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()) + str(chance.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, null, empty, wordless, very long and repeated texts, a repeated row, and extra columns with names that operators use."""
    base = sentence(1, 120)
    texts = [base, base, base.replace("alpha", "omega", 1), None, "", " \n\t ", "one two", sentence(2, 30_000), sentence(3, 80), sentence(4, 60)]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8]], SCHEMA).cache()


def test_mix_takes_near_the_target(spark):
    rows = [(i, f"s{i % 4 // 2}", 1 + i % 7, f"t{i}") for i in range(4000)] + [(5000, None, 10, "a"), (5001, "empty", 0, "b")]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, text string").withColumn("key", mixing.document_hash("doc_id", "text"))
    plan = mixing.plan_mix(sized, {"s0": 1, "s1": 2, None: 3, "empty": 1})
    mixed = mixing.apply_mix(sized, plan)
    got = {r[0]: r for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")), F.first("target"), F.max("copies")).collect()}
    assert got[None][1] == 30 and got[None][2] == 30
    assert got["s0"][1] == pytest.approx(got["s0"][2], abs=7) and got["s1"][1] == pytest.approx(got["s1"][2], abs=7)
    assert mixing.repeated(mixed).agg(F.sum("size")).first()[0] == sum(r[1] for r in got.values())
    assert mixing.plan_mix(sized.limit(0), {}) == []


def test_smaller_mix_is_a_subset(spark):
    sized = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(3).alias("size")).withColumn("key", mixing.document_hash("doc_id"))
    taken = lambda total: {r[0] for r in mixing.apply_mix(sized, mixing.plan_mix(sized, {"s": 1}, total=total)).where("copies > 0").select("doc_id").collect()}
    small, large = taken(900), taken(3000)
    assert small < large and len(small) == 300


def least_maximum(sizes: list[int], shards: int) -> int:
    """Brute force over all ways to cut."""
    best = [0] + [10**9] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[j], sum(sizes[j:i])) for j in range(i + 1)) for i in range(len(sizes) + 1)]
    return best[-1]


def test_shards_are_optimal_and_gapless(spark, docs):
    chance = random.Random(5)
    rows = [(i, chance.choice([1, 2, 3, 40]), chance.randint(0, 40)) for i in range(200)]
    sized = spark.createDataFrame(rows, "doc_id long, size long, word int").withColumn("key", sharding.group_hash("word"))
    placed = sharding.assign_shards(sized, sharding.shard_starts(sized, 4), "doc_id").collect()
    groups = {}
    for r in placed:
        groups[r.key] = groups.get(r.key, 0) + r.size
    by_shard = {k: [r for r in placed if r["shard"] == k] for k in range(4)}
    assert max(sum(r["size"] for r in v) for v in by_shard.values()) == least_maximum([groups[k] for k in sorted(groups)], 4)
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by_shard.values())
    assert len({(r.key, r["shard"]) for r in placed}) == len(groups)
    assert sharding.shard_starts(sized.limit(0), 3) == [1 << 60] * 2


def test_near_duplicates(spark, docs):
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(10)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9]
    assert [got[i].n_shingles for i in (3, 4, 5, 6)] == [0, 0, 0, 1]
    assert near_duplicates.drop_near_duplicates(docs).count() == 9
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_match_brute_force(spark):
    chance, texts = random.Random(9), []
    for family in range(6):
        base = sentence(100 + family, 90).split()
        for _ in range(25):
            rate = chance.choice([0.0, 0.01, 0.03, 0.06])
            texts.append(" ".join(w if chance.random() > rate else "changed" + str(chance.randint(0, 999)) for w in base))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    least = list(range(len(texts)))
    for _ in range(10):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == least


def test_leaks_match_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 40)
    item, short = sentence(3, 80).split()[10:40], "one two"
    bench = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, None), (4, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(docs, bench).collect()}
    assert got[8].n_hit == 30 and list(got[8]["items"]) == ["1"] and got[6].n_hit == 2 and got[6].n_words == 2
    assert [got[i].n_hit for i in (0, 3, 4, 5, 7)] == [0] * 5
    assert decontamination.find_leaks(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_quality_measures_match_brute_force(spark, docs):
    def repeat_words(words):
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        return len({i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)})

    texts = ["a b c a b c d", "x\nx\n\n\ny x", "# $5 <b> a|b", "a a a a a", "", None, "a b"]
    got = quality.apply_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, r in zip(texts, got):
        words, lines = re.findall(r"[^ \t-\r]+", text or ""), [x for x in (text or "").split("\n") if x.strip()]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_repeat_words == repeat_words(words) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or "")) and not r.passed
    assert quality.apply_rules(docs).count() == 11


def test_repeated_passages(spark, docs):
    a, b, c = (sentence(i, 30) for i in (20, 21, 22))
    rows = [(1, f"{a}\n{b}\nend"), (2, f"start\n\n{a}\n{b}"), (3, f"{a}\nx"), (4, None), (5, f"{c}\n{c}\n{c}"), (1, f"{a}\n{b}\nend")]
    got = line_duplicates.delete_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.select("doc_id", "text").collect()), key=str) == sorted(
        [rows[0], (2, "start\n"), rows[2], rows[3], (5, c), rows[5]], key=str
    )
    assert line_duplicates.delete_repeated_passages(docs).count() == 11


def test_repeated_passage_goes_up_to_its_last_line(spark):
    """The short first and last lines of a passage go too, though no window of enough words begins or ends in between."""
    passage = "\n".join(sentence(seed, n) for seed, n in ((30, 5), (31, 40), (32, 30), (33, 4), (34, 3)))
    rows = [(1, f"{sentence(40, 9)}\n{passage}\n{sentence(41, 60)}"), (2, f"{sentence(42, 60)}\n{passage}\n{sentence(43, 7)}")]
    got = dict(line_duplicates.delete_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert got == {1: rows[0][1], 2: f"{sentence(42, 60)}\n{sentence(43, 7)}"}


def test_runs_are_cut_from_packed_word_hashes(spark):
    """Each hash takes as many bytes, small and negative ones too, so that equal runs are found wherever they begin."""
    hashes = spark.createDataFrame([([0, 1, -1, 7, 0, 1, -1, 8],)], "words array<long>")
    packed = hashes.select(line_duplicates._packed(F.col("words")).alias("packed"))
    run = lambda start: line_duplicates._hash(F.col("packed"), F.lit(start), F.lit(3))
    size, *runs = packed.select(F.length("packed"), *map(run, range(6))).first()
    assert size == 8 * line_duplicates.HASH_BYTES
    assert runs[0] == runs[4] and len(set(runs)) == 5


def test_repeated_passages_may_begin_and_end_inside_lines(spark):
    """Against brute force over all runs of words, with passages of every length around the least, broken into lines anew."""
    chance = random.Random(9)
    passages = [sentence(50 + i, n).split() for i, n in enumerate((11, 12, 13, 30, 80))] + [["same"] * 40]
    rows = []
    for i in range(60):
        words = sentence(900 + i, 20).split()
        for passage in chance.sample(passages, 2):
            start = chance.randint(0, 3)
            words += passage[start:] + sentence(1000 + 7 * i + start, chance.randint(0, 9)).split()
        rows.append((i, "".join(w + chance.choice("    \n") for w in words)))
    seen, expected = set(), {}
    for i, text in rows:
        words = text.split()
        gone = set()
        for at in range(len(words) - 11):
            window = tuple(words[at : at + 12])
            gone.update(range(at, at + 12) if window in seen else ())
            seen.add(window)
        expected[i] = [w for at, w in enumerate(words) if at not in gone]
    got = line_duplicates.delete_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), least_words=12)
    assert {r.doc_id: r.text.split() for r in got.collect()} == expected


def test_text_around_a_repeated_passage_keeps_its_lines(spark):
    a, b = sentence(60, 30), sentence(61, 30)
    rows = [(1, f"{a} {b}"), (2, f"c {a} {b} d"), (3, f"e {a}\n{b} f"), (4, f"g\n{a}\n{b} h\n"), (5, f"i {a}\n{b}\nj"), (6, f"{a}\n{b}\n")]
    got = line_duplicates.delete_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in got.collect()} == {
        1: (rows[0][1], 0), 2: ("c d", 0), 3: ("e\nf", 0), 4: ("g\nh\n", 1), 5: ("i\nj", 1), 6: ("", 2)
    }


def test_personal_data(spark, docs):
    text = "Ünï a.b@c.de.@x.yz, 10.0.0.256 10.0.0.25; 4111 1111 1111 1111 or +1 (555) 010-9999 password=9f8e7d6c5b4a3f2e"
    plain = [(i, f"see page {i} of volume 20{i:06d} and password=ab{i}cd99ef{i}aa77") for i in range(30)]
    marked = personal_data.mark(spark.createDataFrame([(100, text), (101, None), *plain], "doc_id long, text string"))
    found = personal_data.add_spans(marked, personal_data.train_classifier(marked)).where("doc_id >= 100").orderBy("doc_id")
    spans = found.collect()
    values = [text[s.start : s.end] for s in spans[0].spans]
    assert values == ["a.b@c.de", ".@x.yz", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 010-9999", "9f8e7d6c5b4a3f2e"]
    assert spans[1].spans == [] and personal_data.mark(docs).count() == 11
    assert personal_data.estimate([]) == {}


def test_toxicity_separates_inflected_words(spark, docs):
    rows = []
    for i in range(300):
        words = sentence(500 + i, 40).split()
        if i % 3 == 0:
            words[5], words[20] = f"grumblix{'aeiou'[i % 5]}", "snarfel"
        rows.append((" ".join(words), int(i % 3 == 0)))
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    tests = spark.createDataFrame([("alpha grumblixen beta snarfel",), ("alpha beta",), ("",), (None,)], "text string")
    got = [r.toxicity for r in toxicity.score_toxicity(tests, model).collect()]
    assert got[0] > 0.7 and max(got[1:]) < 0.3
    assert toxicity.score_toxicity(docs, toxicity.train(spark.createDataFrame([], "text string, toxic int"))).count() == 11


def test_language_falls_back_to_letters(spark, docs):
    rows = [("the thing was there with other weather", "en"), ("der schein ist nicht leicht gemacht", "de")] * 5 + [(None, "en"), ("x", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    tests = spark.createDataFrame([("the weather",), ("schicht",), ("123 !",), (None,)], "text string")
    assert [r.lang_pred for r in language.identify_languages(tests, model).collect()] == ["en", "de", "und", "und"]
    assert language.identify_languages(docs, language.train(docs.select("text", F.lit(None).cast("string").alias("lang")))).count() == 11


def test_signs_without_a_letter_have_no_language():
    assert language.words_of("² ½ 12 _ ①") == []
    assert language.words_of("20 m² Straße") == ["m²", "straße"]


def test_licenses(spark, docs):
    model = licenses.train([sentence(i, 25) for i in range(300)])
    text = f"{sentence(1, 20)}\nReleased under the MIT License.\nWe licensed nothing to the general public today"
    got = licenses.find_licenses(spark.createDataFrame([(text,), (None,)], "text string"), model).collect()
    assert [(n.line, n.family) for n in got[0].licenses] == [(1, "mit")] and got[1].licenses == []
    assert licenses.find_licenses(docs, model).where(F.size("licenses") > 0).count() == 0


def test_word_count_splits_at_ascii_space_only(spark):
    rows = spark.createDataFrame([("a b c\x0bd",), (None,)], "text string")
    assert [r[0] for r in rows.select(word_count(F.col("text"))).collect()] == [3, 0]
