"""Spelling variants, languages and hard negatives against plain versions over small made-up tables, odd rows included."""

import re
from collections import Counter

import numpy as np
import pytest

from harvestry.llm import hard_negatives, language, spelling

WORDS = "harbour lantern meadows thunder whisper blossom captain journey kitchen village".split()


def variants_by_pairs(counts, ratio=10):
    def near(a, b):
        a, b = sorted((a, b), key=len)
        if a == b or len(b) - len(a) > 1:
            return False
        first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[first + (len(a) == len(b)) :] == b[first + 1 :]

    close = {a: [b for b in counts if near(a, b)] for a in counts}
    form = {}
    for word, others in close.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(close[w]), counts.get(form.get(w))) for w, n in counts.items()}


def invented_counts(seed=4):
    """Made-up words with chains of ever rarer misspellings, accents, ties and one very long word."""
    rng, counts = np.random.default_rng(seed), {}
    for word in WORDS:
        n = 5000
        for _ in range(6):
            counts[word] = n
            for _ in range(8):
                at, letter = int(rng.integers(len(word))), "abé÷ÿz"[int(rng.integers(6))]
                other = (word[:at] + letter + word[at + 1 :], word[:at] + word[at + 1 :], word[:at] + letter + word[at:])[int(rng.integers(3))]
                counts.setdefault(other, max(1, n // int(rng.integers(5, 15))))
            word, n = other, counts[other]
    counts.update({"x" * 5000: 7, "x" * 5001: 90, "aaaaaaa": 3, "aaaaaaaa": 30, "aaaaaaaaa": 300})
    return counts


def test_variants_equal_all_pairs(spark):
    counts = invented_counts()
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)).collect()
    assert {tuple(r) for r in got} == variants_by_pairs(counts) and len(got) == len(counts)


def test_variants_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 8)
    monkeypatch.setattr(spelling, "PAIRS", 16)
    test_variants_equal_all_pairs(spark)


def test_variants_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = [None, "", "Harbour harbour HARBOUR's", "ÉTÉS été×jour naïveté 1harbours2", "short, lantern\nlantern", "lantern"] * 3
    got = spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n long").repartition(3)).collect()
    lowered = "\n".join(t or "" for t in texts).encode().lower().decode()
    assert {r["word"]: r["n"] for r in got} == {w: n for w, n in Counter(re.findall("[a-zA-ZÀ-ÿ]+", lowered)).items() if len(w) >= 7}


def vectors(seed=6, n=300):
    """Made-up vectors with copies, ties, odd sizes and rows that take no part."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(0, 0.3, 20).tolist(), int(rng.integers(3))) for i in range(n)]
    rows += [(1000 + i, rows[5][1], i % 3) for i in range(30)]
    rows += [(2000, None, 1), (2001, [None] * 20, 1), (2002, [float("nan")] * 20, 1), (2003, [float("inf")] * 20, 1), (2004, [0.5] * 20, None),
             (None, [0.5] * 20, 1), (2005, [], 1), (2010, [0.25] * 3, 2), (2020, [-700.0] * 20, 0)]
    return rows + rows[:3]


def negatives_by_sorting(rows, every):
    whole = lambda e: np.pad(np.floor(256 * np.array(e, float)), (0, 20 - len(e))).astype(int)
    taken = {i: (label, whole(e)) for i, e, label in rows
             if None not in (i, e, label) and all(x is not None and np.isfinite(x) for x in e)}
    found = set()
    for anchor in (i for i in taken if i % every == 0):
        scores = {i: int(e @ taken[anchor][1]) for i, (_, e) in taken.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        same = [i for i in order if taken[i][0] == taken[anchor][0]][:5]
        other = [i for i in order if taken[i][0] != taken[anchor][0]]
        for positive in same:
            best = scores[positive]
            for rank, i in enumerate([i for i in other if 80 * best <= 100 * scores[i] <= 100 * best][:5], 1):
                found.add((anchor, positive, rank, i, best, scores[i]))
    return found


def test_hard_negatives_equal_a_full_sort(spark, monkeypatch):
    frame = spark.createDataFrame([(*row, 7) for row in vectors()], "vec_id long, embedding array<float>, label int, cell int").repartition(4)
    exact = [(i, e and [x if x is None else float(np.float32(x)) for x in e], label) for i, e, label in vectors()]
    for sizes in ({}, {"SLICE": 40, "ANCHORS": 9, "TOGETHER": 4, "STRIP": 16}):
        for name, size in sizes.items():
            monkeypatch.setattr(hard_negatives, name, size)
        got = hard_negatives.hard_negatives(frame, frame["vec_id"] % 10 == 0).collect()
        assert {tuple(r) for r in got} == negatives_by_sorting(exact, 10) and len(got) == len(set(got))


def test_hard_negatives_of_nothing(spark):
    frame = spark.createDataFrame([(2, None, 1), (3, [], None)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(frame, frame["vec_id"] > 0).count() == 0


def test_subset_sums_give_inner_products():
    rng = np.random.default_rng(1)
    for largest in (300, 10**6, 2**40):
        a, b = rng.integers(-largest, largest, (5, 16)), rng.integers(-300, 300, (70, 16))
        planes = hard_negatives.bit_planes(b, 10)
        assert (hard_negatives.from_planes(planes) == b).all()
        assert (hard_negatives.scores(a, planes) == a @ b.T).all()


def test_languages_of_unseen_texts(spark):
    # Two made-up languages of different syllables; one is written in two manners.
    rng = np.random.default_rng(2)
    syllables = {"aa": ["ka", "ru", "mo", "ti"], "bb": ["sch", "ein", "der", "ung"], "bb2": ["ост", "ени", "про"]}

    def text(kind):
        return " ".join("".join(rng.choice(syllables[kind], 3)) for _ in range(int(rng.integers(5, 60))))

    kinds = [("aa", "bb", "bb2")[i % 3] for i in range(300)]
    examples = [(i, text(kind), kind[:2]) for i, kind in enumerate(kinds)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, text("aa"), None), (903, "123 !", "aa")]
    model = language.fit(spark.createDataFrame(examples + odd, "doc_id long, text string, lang string"), per_language=60)
    assert sorted(set(model.languages)) == ["aa", "bb"]
    asked = [(text(kind), kind[:2]) for kind in kinds[:90]]
    asked += [(None, "und"), ("", "und"), ("42 - ?!", "und"), ("kamoti " * 60_000, "aa"), ("KARUMO", "aa")]
    frame = spark.createDataFrame([(*row, "x") for row in asked], "text string, expected string, found string")
    got = frame.select("text", "expected", language.identified(frame, model).alias("of")).collect()
    assert [r["of"]["lang"] for r in got] == [r["expected"] for r in got]
    assert all(0 <= r["of"]["score"] <= 1 for r in got)
    assert all(r["of"]["rejected"] and r["of"]["score"] == 0 for r in got if r["expected"] == "und")
    strange = spark.createDataFrame([("ωψξ ωψξξ ψωω",)], "text string")
    assert strange.select(language.identified(strange, model)["rejected"]).first()[0]


def test_no_languages_learned(spark):
    model = language.fit(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
    frame = spark.createDataFrame([("some text",), (None,)], "text string")
    assert [tuple(r[0]) for r in frame.select(language.identified(frame, model)).collect()] == [("und", 0.0, True)] * 2


def test_ngrams_stay_within_words():
    counts = language.ngram_counts(["ab", "", "c d", "9"])
    assert np.bincount(counts.of, counts.weight, minlength=4).tolist() == [8, 0, 8, 0]
    assert counts.weight.dtype == np.float32 and pytest.approx(1) == (language.weighted(counts, np.ones(language.FEATURES)).weight[:8] ** 2).sum()
