"""The training-data operators against plain versions over small made-up texts, odd rows included."""

import itertools
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from harvestry.llm import bytetext, context_mixing, fingerprints, frames, line_dedup, mixing, neighbours, packing, repeated_passages, similar_documents, token_counts
from harvestry.llm.tokens import UnitEncoder, tokenizer_path

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
SCHEMA = "doc_id long, text string, lang string, source string, line string, n long, token long, key string"


def rows(seed=3, n=60):
    """Invented texts: random words with shared lines, copies with few changes, blanks, nulls and long texts."""
    rng = np.random.default_rng(seed)
    lines = [" ".join(rng.choice(WORDS, int(rng.integers(1, 30)))) for _ in range(80)]
    texts = ["\n".join(rng.choice(lines, int(rng.integers(1, 7)))) for _ in range(n)]
    for i in range(0, n - 1, 4):
        words = texts[i].split(" ")
        words[int(rng.integers(len(words)))] = "CHANGED"
        texts[i + 1] = " ".join(words)
    texts += [None, "", " \t\n ", "one", "One", "a b c", "A  b\tc", "été déjà vu", texts[0], texts[0].upper(), " ".join(rng.choice(WORDS, 20_000)),
              "  padded line here \r\nend", "padded LINE here\nend", "x <|endoftext|> y", "a\n\n\nb"]
    return [(i, t, ("en", "fr", None)[i % 3], ("b", "a", "ä", None, "z")[i % 5 if i % 7 else 0], "x", 1, 2, "k") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def test_lines_of_earlier_documents_go(docs):
    texts = {r[0]: (r[1] or "").split("\n") for r in rows()}
    key = lambda line: lowered(line.strip(" \t\n\x0b\x0c\r"))
    owner = {}
    for i in sorted(texts):
        for line in texts[i]:
            owner.setdefault(key(line), i)
    kept = {i: "\n".join(x for x in lines if len(key(x)) < 10 or owner[key(x)] == i) for i, lines in texts.items()}
    got = line_dedup.drop_repeated_lines(docs, batches=4).collect()
    assert {r["doc_id"]: r["text"] for r in got} == kept
    assert all(r["n_lines"] == len(texts[r["doc_id"]]) and r["n_lines"] - r["n_dropped"] == (len(r["text"].split("\n")) if r["n_lines"] > r["n_dropped"] else 0) for r in got)
    assert set(docs.columns) <= set(got[0].asDict())


def test_context_limits_equal_direct_sums(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    sizes = np.array([len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows()])
    got = token_counts.context_limits(token_counts.length_histogram(docs, tokenizer_path())).collect()
    assert {r["length"]: r["docs"] for r in got} == Counter(sizes.tolist())
    for r in got:
        limit = r["length"]
        assert (r["docs_longer"], r["tokens_longer"], r["truncated_tokens"], r["total_tokens"]) == (
            (sizes > limit).sum(), sizes[sizes > limit].sum(), np.minimum(sizes, limit).sum(), sizes.sum())
        assert r["share_within"] == pytest.approx((sizes <= limit).mean())


def brute_components(texts):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in texts}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            a, b = sorted((root(a), root(b)))
            label[b] = a
    return {(i, len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("seed", [3, 8])
def test_similar_groups_equal_all_pairs(spark, seed):
    rng, texts = np.random.default_rng(seed), [(r[0], r[1]) for r in rows(seed, 40)]
    # A chain whose ends are not similar, and a crowd of near copies of one text.
    chain = [str(x) for x in rng.integers(0, 999, 120)]
    for k in range(8):
        chain = chain[3:] + [f"new{k}a", f"new{k}b", f"new{k}c"]
        texts.append((1000 - k, " ".join(chain)))
    for k in range(40):
        copy = list(chain)
        for at in rng.integers(0, 120, 3):
            copy[at] = f"edit{k}"
        texts.append((2000 + k, " ".join(copy)))
    got = similar_documents.similar_groups(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    assert {tuple(r) for r in got} == brute_components(texts)


def test_similar_groups_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "MEMBERS", 4)
    monkeypatch.setattr(similar_documents, "TURNS", 1)
    test_similar_groups_equal_all_pairs(spark, 5)


def test_a_large_group_is_compared_in_bounded_cells_and_not_with_itself(spark):
    # All documents have one circle; only the last is of another group.
    rows = spark.range(3001).selectExpr("id as doc_id", "if(id = 3000, 3000L, 0L) as group", "7L as held_by")
    asked, held = (df.toPandas() for df in similar_documents._cells(rows, rows))
    cell = ["held_by", "part", "block", "ask"]
    assert max(df.groupby(cell).size().max() for df in (asked, held)) < 1.5 * similar_documents.MEMBERS
    met = asked.merge(held, on=cell)
    assert set(zip(met["doc_id_x"], met["doc_id_y"])) - {(3000, 3000)} == {(i, 3000) for i in range(3000)} | {(3000, i) for i in range(3000)}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    vectors = [(i, [float(np.float32(x)) for x in centres[i % 20] + 0.4 * rng.normal(size=16)]) for i in range(1500)]
    vectors += [(1500 + i, vectors[7][1]) for i in range(12)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (None, vectors[0][1])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, F.col("vec_id") % 50 == 0).collect()
    matrix = np.array([v for _, v in vectors])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    found = defaultdict(dict)
    for r in got:
        found[r["query_id"]][r["rank"]] = (r["vec_id"], r["score"])
    queries = [i for i, _ in vectors if i % 50 == 0]
    assert sorted(found) == queries
    hits = 0
    for q in queries:
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(len(near)), -near.round(12)))[:5]) & {v for v, _ in found[q].values()})
        assert sorted(found[q]) == [1, 2, 3, 4, 5]
        assert all(score == pytest.approx(near[v], abs=1e-12) for v, score in found[q].values())
    assert hits / (5 * len(queries)) >= 0.9


def test_text_scores(docs):
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    got = {r["doc_id"]: r for r in context_mixing.score_texts(docs, held_out).collect()}
    out = {r[0]: zlib.crc32(str(r[0]).encode()) % 7 == 2 for r in rows()}
    tokens = {r[0]: [*words(r[1]), ""] for r in rows()}
    counts = Counter(t for i, ts in tokens.items() if not out[i] for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    assert set(got) == set(tokens)
    for i, ts in tokens.items():
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["train_tokens"]) == (out[i], len(ts), total)
        assert got[i]["n_known"] == sum(t in counts for t in ts)
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in ts))
        assert got[i]["score"] < 0


def test_text_scores_profit_from_word_order(spark):
    # Invented sentences in random order: each word tells the next, which single words' counts can't show.
    rng = np.random.default_rng(5)
    sentences = [" ".join(rng.choice(WORDS, 12)) for _ in range(12)]
    texts = [(i, " ".join(rng.choice(sentences, 8))) for i in range(120)]
    made = context_mixing.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 6 == 0).where("held_out").collect()
    assert len(made) == 20 and all(0.5 * r["base_score"] < r["score"] for r in made)


def test_each_text_gets_one_sum_however_many_groups_its_tokens_are_in(spark):
    rng = np.random.default_rng(6)
    texts = [(i, " ".join(rng.choice(WORDS, 40)), i % 5 == 0) for i in range(60)]  # made-up word salad
    docs = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean").repartition(3)
    tokens = bytetext.mix(np.arange(8, dtype=np.uint64))
    shared = spark.sparkContext.broadcast(context_mixing.Code.build(np.sort(tokens), np.full(8, 9), np.full(4, 50)))
    events = context_mixing.context_events(docs, shared, 7)
    assert events.select("part").distinct().count() == 7
    made = context_mixing.mixed_scores(events, shared).collect()
    assert sorted(r["doc_id"] for r in made) == list(range(60)) and all(r["score"] < 0 for r in made)


def test_equal_events_are_one_but_held_out_ones_stand_apart():
    listed = np.zeros(6, context_mixing.EVENT)
    listed["symbol"], listed["before"][:, 2] = [4, 2, 4, 2, 4, 2], [0, 0, 0, 0, 0, 1]
    at, event = context_mixing.distinct_events(listed, np.array([True, False, False, False, True, False]))
    assert (at.tolist(), event.tolist()) == ([1, 2, 0, 5], [2, 0, 1, 0, 2, 3])


def test_codes_are_complete_and_short_for_frequent_tokens():
    code = context_mixing.Code.build(np.arange(1, 6, dtype=np.uint64), np.array([50, 3, 20, 9, 2]), np.array([7]))
    words = ["".join(map(str, code.bit[a:b])) for a, b in zip(code.first, code.first[1:])]
    assert sum(2.0 ** -len(w) for w in words) == 1 and len(words[0]) == min(map(len, words))
    assert not any(a != b and b.startswith(a) for a in words for b in words)


def test_rare_words_are_predicted_from_context():
    # Made-up hashes: tokens 8 to 15 have no code of their own, and each follows one frequent token only.
    code = context_mixing.Code.build(np.arange(1, 8, dtype=np.uint64), np.full(7, 100), np.full(8, 12))
    assert code.symbols(np.array([3, 9, 17], np.uint64)).tolist() == [2, 8, 8]
    events = np.zeros(14, context_mixing.EVENT)
    events["before"][:, 0] = np.arange(14) % 7
    events["symbol"] = np.where(np.arange(14) < 7, np.arange(14) % 7 + 7, 14 - 1 - np.arange(14) % 7)
    taught = np.where(np.arange(14) < 7, 50, 0).astype(np.float32)
    logs = context_mixing.event_scores(events, taught, code)
    assert logs[:7].min() > -0.3 and logs[7:10].max() < -1


def test_events_are_read_where_they_lie():
    events = np.zeros(9, context_mixing.EVENT)
    events["symbol"] = np.arange(9)
    blobs = pa.array([events[:2].tobytes(), events[2:5].tobytes(), b"", events[5:].tobytes()])
    for column, expected in (([blobs], range(9)), ([blobs.slice(1, 2)], range(2, 5)), ([blobs.slice(3), blobs.slice(0, 1)], [5, 6, 7, 8, 0, 1])):
        assert context_mixing._listed(pa.chunked_array(column))["symbol"].tolist() == list(expected)


def test_equal_texts_have_equal_fingerprints(docs):
    made = fingerprints.fingerprints(docs.select("doc_id", "text", F.concat("text", F.lit(" and a little more")).alias("longer")),
                                     fingerprints.rarity_ranks(docs), {"text": "print"}, {"near": ("text", "longer")}).collect()
    prints, texts = {r["doc_id"]: r for r in made}, {r[0]: r[1] for r in rows()}
    assert prints[60]["print"] == prints[61]["print"] == ""
    assert prints[0]["print"] == prints[68]["print"]
    assert all(r["near"] > 0.5 for i, r in prints.items() if len(texts[i] or "") > 600)


def test_repeated_passages_keep_their_first_place(spark):
    passage = "This invented passage stands in several documents and is long enough to count."
    texts = [(1, "Opening words that only the first document has at all. " + passage), (2, passage + " Short. A closing sentence that nothing else repeats anywhere."),
             (3, "é " * 30 + "\n" + passage.upper() + "\nShort."), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, start int")
    got = repeated_passages.repeated_passages(docs)
    assert {(r["doc_id"], r["kept_doc_id"], lowered(dict(texts)[r["doc_id"]][r["start"] : r["end"]])) for r in got.collect()} == {
        (2, 1, lowered(passage)), (3, 1, lowered(passage))}
    left = {r["doc_id"]: r["text"] for r in repeated_passages.remove_passages(docs, got).collect()}
    assert left[1] == texts[0][1] and passage not in left[2] and left[4] is None


def test_repeated_runs_of_short_sentences_and_lines_go(spark):
    # Invented sentences and lines, each too short to count alone.
    talk = "We went out. It rained. Nobody came. So we sat. Then it got dark. We left."
    items = "two apples\none pear\nsome bread\na jar of honey\nsalt"
    texts = {1: f"{talk} The end of one.\n{items}\nfirst", 2: f"Hello. {talk} Bye.\nsecond", 3: f"third\n{items}\nlast", 4: "Ha ha. " * 30}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in repeated_passages.remove_passages(docs, repeated_passages.repeated_passages(docs)).collect()}
    assert left[1] == texts[1]
    assert left[2].split() == ["Hello.", "Bye.", "second"] and left[3].split() == ["third", "last"]
    assert 40 <= len(left[4].strip()) < 60


def test_packing_keeps_every_id_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows()}
    got = packing.pack(packing.token_pieces(docs, tokenizer_path())).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(whole[r["doc_id"]]) and r["doc_tokens"] == len(ids[r["doc_id"]])
        whole[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert whole == ids
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_packing_hands_python_few_texts_at_once(spark):
    def rows(batches):
        for batch in batches:
            ids, size = batch["id"], len(batch)
            own = pa.array([str(i).encode() for i in ids.to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([i // 2 or None for i in ids.to_pylist()], pa.int64()), pa.array([0] * size), pa.array([9] * size), ids, own, pa.array([size] * size)],
                                             names=["doc_id", "start", "length", "id", "ids", "together"])

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    pieces = spark.range(3000).coalesce(1).mapInArrow(rows, "doc_id long, start long, length long, id long, ids binary, together long")
    got = packing.pack(pieces).collect()
    assert max(r["together"] for r in got) <= packing.TEXTS_AT_ONCE
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
    # Each piece gets its own ids back, also where documents share an id or have none.
    assert sorted((r["id"], bytes(r["ids"])) for r in got) == [(i, str(i).encode()) for i in range(3000)]


def test_tasks_end_without_tables_of_powers():
    data = np.full(1 << 16, 97, np.uint8)
    hashed = bytetext.SpanHasher(data)(np.array([0, 5]), np.array([3, 8]))
    assert bytetext._powers and hashed[0] == hashed[1]
    frames.return_memory()
    assert not bytetext._powers
    assert (bytetext.SpanHasher(data)(np.array([0, 5]), np.array([3, 8])) == hashed).all()


def test_units_of_earlier_chunks_are_found_again():
    coder = UnitEncoder(tokenizer_path())
    for at in range(0, 600, 50):
        texts = [f"word {i} of {i * i} things, {i // 7} again" for i in range(at, at + 80)]
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        ids, bounds = coder.encode(data, np.cumsum([0, *map(len, texts)]))
        expected = [x.ids for x in coder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected


def test_combinations_fill_windows_with_little_padding():
    lengths = np.random.default_rng(2).gamma(1.5, 500, 8000).astype(int).clip(1, 2048)
    histogram = np.bincount(-(-lengths // 16), minlength=129)[1:].astype(float)
    number, _ = packing.pack_group(lengths, packing.combination_counts(histogram) / len(lengths))
    assert lengths.sum() / (2048 * (number.max() + 1)) > 0.97


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(4)
    texts = [(i, " ".join(["w"] * int(rng.integers(0, 200))), ("b", "a", "ä", None, "z", "b", "b")[i % 7], "kept") for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, target string")
    got = mixing.mix_sources(docs, mixing.word_count(F.col("text"))).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        source = dict((i, s) for i, _, s, _ in texts[r["doc_id"] : r["doc_id"] + 1])[r["doc_id"]]
        assert r["size"] == len(texts[r["doc_id"]][1].split()) and 0 <= r["copies"] <= 2
        sizes[source] += r["size"]
        taken[source] += r["size"] * r["copies"]
        target[source] = r["target"]
    order, weight = ["a", "b", "z", "ä", None], dict(zip(["a", "b", "z", "ä", None], (5, 2, 1, 5, 2)))
    left, full, expected = 1.5 * sum(sizes.values()), set(), {}
    while True:
        level = left / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and weight[s] * level > 2 * sizes[s]}
        if not over:
            break
        full |= over
        left -= sum(2 * sizes[s] for s in over)
    for s in order:
        expected[s] = 2 * sizes[s] if s in full else weight[s] * level
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= 200


def test_mix_repeats_longer_texts_more_as_its_rates_say(spark):
    texts = [(i, "w " * (10, 40, 100, 300)[i % 4], "s") for i in range(8000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    for share in (1.2, 1.5, 1.8):
        got = mixing.mix_sources(docs, mixing.word_count(F.col("text")), share=share).groupBy("size").agg(F.avg("copies").alias("copies")).collect()
        sizes, low, high = np.array([10, 40, 100, 300]), 0.0, 1.0
        for _ in range(60):
            tilt = (low + high) / 2
            rates = 2 / (1 + np.exp(-tilt * sizes))
            low, high = (low, tilt) if (rates * sizes).sum() > share * sizes.sum() else (tilt, high)
        assert [r["copies"] for r in sorted(got)] == pytest.approx(rates.tolist(), abs=0.05)


def test_a_process_keeps_the_state_of_one_kind_of_task():
    first = frames.keep("first", lambda: [1])
    assert frames.keep("first", lambda: [2]) is first
    assert frames.keep("second", lambda: [3]) == [3] and frames.keep("first", lambda: [4]) == [4]
    frames.let_go()
    assert frames.keep("first", lambda: [5]) == [5]


def test_repeated_and_unnamed_rows(spark):
    texts = [(1, "a line of some length"), (1, "a line of some length"), (None, "a line of some length"), (2, "a line of some length\nb")]
    docs = spark.createDataFrame([(i, t, "en", "s", "x", 1, 2, "k") for i, t in texts], SCHEMA)
    assert sorted((r["text"] for r in line_dedup.drop_repeated_lines(docs).collect())) == sorted([texts[0][1]] * 3 + ["b"])
    assert similar_documents.similar_groups(docs).count() == 4
    assert context_mixing.score_texts(docs, F.lit(False)).count() == 4
    assert repeated_passages.repeated_passages(docs).count() == 0
    assert packing.pack(packing.token_pieces(docs, tokenizer_path())).count() == 4
    assert mixing.mix_sources(docs, mixing.word_count(F.col("text"))).count() == 4


# Names that the operators give to columns of their own.
OWN_NAMES = ["gone", "text_hash", "mean", "last", "rate", "of", "own_mean", "bits", "found", "tilt", "limit of", "place", "row"]
