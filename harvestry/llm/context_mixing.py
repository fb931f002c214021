"""Scores of texts by logistic context mixing over words.

A text is a sequence of tokens: its words with A-Z lowered, then an end. Frequent tokens have a prefix code of
their own. All others share codes by their hashes and are told apart by their counts, so that rare words too are
predicted from context and serve as context.
Each bit of a code is predicted from how often it was 0 or 1 after the same last one, two and three tokens and in
general. Weights, gated by how much the contexts have seen, combine these predictions in the logistic
domain, and a table of corrections refines the result. Weights and corrections are learned online.

Tokens are grouped by what comes before them, so that each group finds its own context counts in one task. The
number of groups, and with it the size of the model, grows with the corpus. What the groups find for the texts of one
block goes back together, and is added up there.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.bytetext import SpanHasher, Words, mix, text_chunks
from harvestry.llm.frames import arrow_map, map_groups, shuffle_partitions, whole_groups
from harvestry.session import materialize

FREQUENT = 1 << 15  # tokens with a code of their own; the table of codes is broadcast
COUNTED = 1 << 18  # at most so many tokens have their counts broadcast; those of all others are joined
CLASS_BITS = 15  # the other tokens share at most so many codes, as a power of two
GROUP_TOKENS = 1 << 20
LOG10 = np.float32(1 / np.log(10))
SLICE = 1 << 17  # events that are followed down the code tree together; those after the same token always are
BATCH = 1 << 15  # bits between two lessons of the mixer
UNTAUGHT = 2.0**-40  # what an event without training occurrences adds to counts, so that it is noticed
BACKOFF = np.float32(0.6)  # weight of the shorter context's prediction, in occurrences
SEEN_CLASSES = 5
STEPS = 33
EVENT = np.dtype([("before", "<u2", 3), ("symbol", "<u2")])  # the last three symbols, nearest first


def _places(listed: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Where each token stands in a sorted list, or the list's length."""
    if not len(listed):
        return np.zeros(len(tokens), np.int64)
    place = np.minimum(np.searchsorted(listed, tokens), len(listed) - 1)
    return np.where(listed[place] == tokens, place, len(listed))


@dataclass
class Code:
    """Frequent tokens (sorted hashes with counts) and the code tree over them and the classes of all others.

    A token without a symbol of its own has that of its class, which the low bits of its hash tell. The bits of symbol ``s`` are entries ``first[s]`` to ``first[s + 1]`` of ``node`` and ``bit``; ``prior`` is
    each node's general probability of a 1.
    """

    tokens: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    node: np.ndarray
    bit: np.ndarray
    prior: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray, counts: np.ndarray, others: np.ndarray) -> Code:
        """Huffman's code; ``others`` is how often the tokens of each class came, for a power of two of classes."""
        leaves = len(tokens) + len(others)
        weight = np.ones(2 * leaves - 1)
        weight[:leaves] += np.append(counts, others)
        parent, side = np.full(len(weight), -1), np.zeros(len(weight), np.uint8)
        heap = [(w, i) for i, w in enumerate(weight[:leaves].tolist())]
        heapq.heapify(heap)
        for new in range(leaves, len(weight)):
            (zero, left), (one, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], side[right], weight[new] = new, 1, zero + one
            heapq.heappush(heap, (zero + one, new))
        ones = np.zeros(len(weight))
        ones[parent[side == 1]] = weight[side == 1]
        steps, symbol, at = [], np.arange(leaves), np.arange(leaves)
        while len(symbol := symbol[parent[at] >= 0]):
            at = at[parent[at] >= 0]
            steps.append((symbol, parent[at], side[at]))
            at = parent[at]
        symbol, node, bit = (np.concatenate(x) if steps else np.zeros(0, int) for x in (zip(*steps) if steps else ((),) * 3))
        order = np.lexsort((-node, symbol))  # from the root down: parents are numbered after their children
        return cls(tokens, counts, np.searchsorted(symbol[order], np.arange(leaves + 1)), node[order].astype(np.int32),
                   bit[order].astype(np.uint8), np.clip(ones / weight, 1e-6, 1 - 1e-6).astype(np.float32))

    def general_scores(self) -> np.ndarray:
        """Log probability of each symbol from the general probabilities alone."""
        chance = np.where(self.bit == 1, self.prior[self.node], 1 - self.prior[self.node])
        return np.diff(np.append(0, np.cumsum(np.log(chance, dtype=float)))[self.first])

    def symbols(self, tokens: np.ndarray) -> np.ndarray:
        own, place = len(self.tokens), _places(self.tokens, tokens)
        classes = len(self.first) - 1 - own
        return np.where(place < own, place, own + (tokens & np.uint64(classes - 1)).astype(np.int64))


_CLASS = np.minimum(np.ceil(np.log2(np.arange(1, 18))), SEEN_CLASSES - 1).astype(np.int64)


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _fresh_weights() -> np.ndarray:
    return np.tile(np.array([[0], [0], [0.3], [0.7]], np.float32), (1, SEEN_CLASSES**3))


def _fresh_correction() -> np.ndarray:
    return np.tile(_squash(np.linspace(-10, 10, STEPS)), (SEEN_CLASSES, 1)).astype(np.float32)


@dataclass
class Mixer:
    """Gated weights of the four predictions, and corrections by what the longest context has seen."""

    weights: np.ndarray = field(default_factory=_fresh_weights)
    correction: np.ndarray = field(default_factory=_fresh_correction)

    def step(self, chances: np.ndarray, seen: np.ndarray, bit: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Probabilities of a 1 for a batch of bits; then learns from those with a ``weight``."""
        inputs = _stretch(np.clip(chances, np.float32(1e-5), np.float32(1 - 1e-5)))
        classes = _CLASS.take(seen.astype(np.int64), mode="clip")
        gate = (classes[0] * SEEN_CLASSES + classes[1]) * SEEN_CLASSES + classes[2]
        mixed = np.clip(sum(inputs[k] * self.weights[k].take(gate) for k in range(4)), -10, 10)
        plain = _squash(mixed)
        place = (mixed + 10) * np.float32((STEPS - 1) / 20)
        cell = np.minimum(place.astype(np.int64), STEPS - 2)
        part = place - cell.astype(np.float32)
        cell += classes[2] * STEPS
        flat = self.correction.ravel()
        refined = flat.take(cell) * (1 - part) + flat.take(cell + 1) * part

        # What has no weight adds nothing to the sums.
        error, spread = (bit - plain) * weight, plain * (1 - plain) * weight
        size = self.weights.shape[1]
        for k in range(4):
            # A Newton step along each weight, shared out as all four move at once.
            along = inputs[k]
            slope, curve = np.bincount(gate, error * along, size), np.bincount(gate, spread * along**2, size)
            self.weights[k] += 0.25 * slope / (curve + 20)
        where = cell + (part > 0.5)
        hits, ones = np.bincount(where, weight, self.correction.size), np.bincount(where, weight * bit, self.correction.size)
        self.correction = (flat + 0.5 * (ones - hits * flat) / (hits + 200)).astype(np.float32).reshape(self.correction.shape)
        return np.clip((plain + refined) / 2, 1e-6, 1 - 1e-6)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a chunk, 0 for each end, and where each text begins."""
    hashes = SpanHasher(words.data)(words.start, words.end)
    return np.insert(hashes, words.first[1:], 0), words.first + np.arange(len(words.first))


def token_counts(docs: DataFrame) -> DataFrame:
    """``token, n``: every distinct token (as a hash) and its count in training texts, 0 if none."""

    def run(batches):
        for batch in batches:
            training = ~np.asarray(batch["held_out"].to_numpy(zero_copy_only=False), bool)
            for first, last, data, offsets in text_chunks(batch["text"]):
                tokens, begin = _tokens(Words(data, offsets))
                tokens, which = np.unique(tokens, return_inverse=True)
                counts = np.bincount(which, np.repeat(training[first:last], np.diff(begin)), len(tokens))
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts.astype(np.int64))], names=["token", "n"])

    return arrow_map(docs.select("text", "held_out"), run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The tokens above a count that at most ``COUNTED`` of them reach, sorted, with their counts.

    Tokens seen once stand for new ones and are never among them. The count is found from a histogram, so that no task
    has to sort the vocabulary.
    """
    step, room, least = F.floor(F.log2("n") * 8), COUNTED, None
    for row in counts.where("n > 1").groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    found = counts.where("n > 1").where(step >= least if least is not None else F.lit(False)).toArrow()
    tokens = found["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["n"].to_numpy()[order]


def unigram_sums(docs: DataFrame, counts: DataFrame, shared, counted, crowds: np.ndarray, known: int, distinct: int) -> DataFrame:
    """``doc_id, rows, n_tokens, n_known, base_score, score``: what follows from single tokens' counts, in parts.

    ``score`` tells tokens of one class apart; ``crowds`` has the training tokens of each class, counted with one more
    for every distinct one and for a new one. Only tokens that are not among the ``counted`` are shuffled to meet their counts.
    """

    def run(batches):
        code, (listed, times) = shared.value, counted.value
        own = len(code.tokens)
        among = np.append(np.zeros(own), -np.log10(crowds))
        logs = np.append(np.log10(times + 1), 0)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch["text"]):
                tokens, begin = _tokens(Words(data, offsets))
                owner, symbol = np.repeat(np.arange(last - first), np.diff(begin)), code.symbols(tokens)
                place = _places(listed, tokens)
                rest = np.flatnonzero(place == len(times))
                # Sums of whole texts travel under an arbitrary token, so that they spread evenly.
                keys = [mix(np.arange(last - first) + offsets[:-1] + 1), tokens[rest]]
                owners = np.concatenate([np.arange(last - first), owner[rest]])
                alone = logs[place]
                sums = [np.bincount(owner, x, last - first) for x in (place < len(times), alone, np.where(symbol < own, 0, alone + among[symbol]))]
                sums = [np.diff(begin), sums[0], sums[1] - np.diff(begin) * np.log10(known + distinct + 1), sums[2]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), batch["doc_id"].slice(first, last - first).take(pa.array(owners)),
                     pa.array(np.repeat([1, 0], [last - first, len(rest)])),
                     *[pa.array(np.append(x, np.zeros(len(rest))).astype(t)) for x, t in zip(sums, (np.int64, np.int64, float, float))]],
                    names=["token", "doc_id", "rows", "n_tokens", "n_known", "base_score", "score"])

    parts = arrow_map(docs.select("doc_id", "text"), run, "token long, doc_id long, rows long, n_tokens long, n_known long, base_score double, score double")
    seen = F.when(F.col("rows") == 0, F.coalesce("n", F.lit(0))).otherwise(0)
    return parts.join(counts, "token", "left").select(
        "doc_id", "rows", "n_tokens", (F.col("n_known") + F.when(seen > 0, 1).otherwise(0)).alias("n_known"),
        *[(F.col(name) + F.log10(seen + 1)).alias(name) for name in ("base_score", "score")])


def context_events(docs: DataFrame, shared, groups: int) -> DataFrame:
    """``part, block, doc_ids, held_out, sizes, events``: tokens with their contexts, grouped by what precedes them.

    A row holds ``sizes[i]`` events of the text ``doc_ids[i]``, for each ``i``. All rows of a text have the same ``block``.
    A frequent preceding word is split by the word before it, a frequent pair by the third word back, and what may
    still be frequent by document.
    """

    def run(batches):
        code = shared.value
        # Other tokens are no more frequent than the rarest that has a code of its own.
        counts = np.append(code.counts, np.full(len(code.first) - 1 - len(code.tokens), code.counts.min(initial=GROUP_TOKENS)))
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch["text"]):
                tokens, begin = _tokens(Words(data, offsets))
                owner, symbol = np.repeat(np.arange(last - first), np.diff(begin)), code.symbols(tokens)
                inside = np.arange(len(tokens)) - begin[owner]
                end = code.symbols(np.zeros(1, np.uint64))[0]
                before = [np.where(inside >= back, np.roll(symbol, back), end) for back in (1, 2, 3)]
                often = np.minimum.accumulate([counts[x] for x in before])
                ids = batch["doc_id"].slice(first, last - first).fill_null(0).to_numpy(zero_copy_only=False)
                pieces = [(x // GROUP_TOKENS + 1).astype(np.uint64) for x in often[1:]]
                pair = mix((before[0] << 16 | before[1]).astype(np.uint64)) + mix(before[2]) % pieces[0] + (mix(ids)[owner] % pieces[1] << np.uint64(32))
                word = np.where(before[0] >= len(code.tokens), np.roll(tokens, 1), before[0].astype(np.uint64))
                part = (mix(np.where(often[0] > GROUP_TOKENS // 4, pair, word)) % np.uint64(groups)).astype(np.int64)
                # Texts stay in order within each part; 16-bit numbers are sorted fastest.
                order = np.argsort(part.astype(np.min_scalar_type(groups)), kind="stable")
                part, owner = part[order], owner[order]
                events = np.zeros(len(order), EVENT)
                events["before"], events["symbol"] = np.stack(before, 1)[order], symbol[order]
                texts = np.flatnonzero(np.diff(part * (last - first) + owner, prepend=-1))
                rows = np.flatnonzero(np.diff(part[texts], prepend=-1))
                lists = lambda values: pa.ListArray.from_arrays(pa.array(np.append(rows, len(texts)), pa.int32()), values)
                which = pa.array(owner[texts] + first)
                ends = np.append(texts[rows], len(events)) * EVENT.itemsize
                blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(events.tobytes())])
                block = np.repeat(np.append(tokens, mix(ids)).sum(), len(rows)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[texts[rows]]), pa.array(block), lists(batch["doc_id"].take(which)), lists(batch["held_out"].take(which)),
                     lists(pa.array(np.diff(np.append(texts, len(events))), pa.int32())), blobs.cast(pa.binary())],
                    names=["part", "block", "doc_ids", "held_out", "sizes", "events"])

    return arrow_map(docs, run, "part long, block long, doc_ids array<long>, held_out array<boolean>, sizes array<int>, events binary")


def _joined(events: np.ndarray) -> np.ndarray:
    """The last three symbols and the event's own as one number, the nearest one first."""
    joined = events["symbol"].astype(np.uint64)
    for k in range(3):
        joined |= events["before"][:, k].astype(np.uint64) << np.uint64(48 - 16 * k)
    return joined


def _shared(counts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which events are in groups that tell one of them something, and these groups numbered anew."""
    telling = counts > 1
    stay = np.flatnonzero(telling.take(group))
    return stay, (np.cumsum(telling) - 1).take(group.take(stay))


def event_scores(events: np.ndarray, taught: np.ndarray, code: Code) -> np.ndarray:
    """Log10 probabilities of distinct events, of which ``taught`` occurrences each are known to the predictors."""
    joined = _joined(events)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    starts = np.flatnonzero(np.diff((joined >> np.uint64(48)).astype(np.int64), prepend=-1))
    cuts = np.append(starts[np.flatnonzero(np.diff(starts // SLICE, prepend=-1))], len(events))
    logs, mixer, general = np.zeros(len(events)), Mixer(), code.general_scores()
    for first, last in zip(cuts, cuts[1:]):
        which = order[first:last]
        logs[which] = _slice_scores(joined[first:last], taught[which], code, general, mixer)
    return logs * LOG10


def _slice_scores(joined: np.ndarray, taught: np.ndarray, code: Code, general: np.ndarray, mixer: Mixer) -> np.ndarray:
    """Log probabilities of sorted events, among them all that follow the same token.

    The events go down the code tree together, one bit at a time. At each node those with the same context are a group,
    whose counts predict the next bit; it splits them into the groups of the node's children.
    """
    symbol = (joined & np.uint64(0xFFFF)).astype(np.int64)
    logs, at, end = general[symbol], code.first[symbol], code.first[symbol + 1]
    own, weight = np.minimum(taught, 1), np.maximum(taught, UNTAUGHT)
    orders = []
    for back in (1, 2, 3):
        context = joined >> np.uint64(64 - 16 * back)
        group = np.append(0, np.cumsum(context[1:] != context[:-1]))
        orders.append(_shared(np.bincount(group, weight), group))
    bits, place = np.zeros(len(joined), np.uint8), np.zeros(len(joined), np.int64)
    while len(present := orders[0][0]):
        entry = at.take(present)
        node, bits[present] = code.node.take(entry), code.bit.take(entry)
        at[present] = entry + 1
        for k, (who, group) in enumerate(orders):
            bit, known = bits.take(who), own.take(who)
            child = 2 * group + bit
            counts = np.bincount(child, weight.take(who), 2 * (group.max(initial=-1) + 1))
            # One occurrence of a training token is left out of what its predictors know, as if it came new.
            total = (counts[::2] + counts[1::2]).take(group) - known
            told = np.flatnonzero(total > 0.5)
            asking, bit_told = who.take(told), bit.take(told)
            total = total.take(told).astype(np.float32)
            ones = (counts[1::2].take(group.take(told)) - known.take(told) * bit_told).astype(np.float32)
            if k == 0:
                # Where even the last token tells nothing, the general probability stands as it is.
                live, one, bit_live = asking, code.prior.take(node.take(told)), bit_told
                place[live] = np.arange(len(live))
                chances, totals = np.empty((4, len(live)), np.float32), np.zeros((3, len(live)), np.float32)
                chances[0], chances[1], totals[0] = one, (ones + BACKOFF * one) / (total + BACKOFF), total
            else:
                where = place.take(asking)
                chances[k + 1] = chances[k]
                chances[k + 1][where] = (ones + BACKOFF * chances[k].take(where)) / (total + BACKOFF)
                totals[k][where] = total
            stay, group = _shared(counts, child)
            who = who.take(stay)
            more = np.flatnonzero(at.take(who) < end.take(who))
            orders[k] = who.take(more), group.take(more)
        weights, gain = taught.take(live), np.empty(len(live), np.float32)
        for first in range(0, len(live), BATCH):
            part = slice(first, first + BATCH)
            bit, before = bit_live[part], one[part]
            after = mixer.step(chances[:, part], totals[:, part], bit, weights[part])
            gain[part] = np.log(np.where(bit == 1, after / before, (1 - after) / (1 - before)))
        logs[live] += gain
    return logs


def _listed(blobs: pa.ChunkedArray) -> np.ndarray:
    """The events in all rows of a column, where they lie if they lie together."""
    parts = []
    for chunk in blobs.chunks:
        _, ends, data = chunk.buffers()
        ends = np.frombuffer(ends, np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
        parts.append(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(EVENT))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def distinct_events(listed: np.ndarray, held_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct event first stands, and which of them each one is; held-out and training ones are told apart."""
    at, event = np.unique(_joined(listed), return_index=True, return_inverse=True)[1:]
    event = 2 * event + held_out
    first = np.full(2 * len(at), len(listed))
    first[event[::-1]] = np.arange(len(listed))[::-1]
    found = first < len(listed)
    return first[found], (np.cumsum(found, dtype=np.int32) - 1)[event]


def mixed_scores(events: DataFrame, shared) -> DataFrame:
    """``doc_id, score``: log10 probabilities of the codes, summed for the texts of each block."""

    def score(group: pa.Table) -> pa.RecordBatch:
        listed = _listed(group["events"])
        texts = group["doc_ids"].combine_chunks()
        held_out, sizes = (group[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("held_out", "sizes"))
        text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        out = np.asarray(held_out, bool)[text]
        # Equal events of all texts are predicted once, in an order that does not depend on how rows arrive.
        at, event = distinct_events(listed, out)
        taught = np.bincount(event, ~out, len(at)).astype(np.float32)
        logs = event_scores(listed[at], taught, shared.value)
        sums = pa.array(np.bincount(text, logs[event], len(sizes)))
        ends = pa.array(np.append(0, np.cumsum(texts.value_lengths().to_numpy())), pa.int32())
        return pa.RecordBatch.from_arrays([group["block"].combine_chunks(), texts, pa.ListArray.from_arrays(ends, sums)], names=["block", "doc_ids", "scores"])

    def by_text(answers: pa.Table):
        flat = pa.table({"doc_id": answers["doc_ids"].combine_chunks().flatten(), "score": answers["scores"].combine_chunks().flatten()})
        sums = flat.group_by("doc_id", use_threads=False).aggregate([("score", "sum")])
        yield from sums.select(["doc_id", "score_sum"]).rename_columns(["doc_id", "score"]).to_batches()

    # Groups are about equally large, so each task gets as many as any other, not what a hash would deal it.
    dealt = events.repartitionById(shuffle_partitions(events.sparkSession), F.col("part").cast("int")).sortWithinPartitions("part")
    answers = arrow_map(dealt, lambda batches: map(score, whole_groups(batches, "part")), "block long, doc_ids array<long>, scores array<double>")
    return map_groups(answers, "block", by_text, "doc_id long, score double")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Texts for which ``held_out`` is true (null counts as false) teach the model nothing. ``score`` is the base-10
    logarithm of the text's probability, so its bits per byte are ``-score / log10(2) / bytes``. ``base_score``
    is that of a unigram model with add-one smoothing; both take words unknown in training as one class.
    ``n_known`` counts tokens seen in training. A null or empty text is its end token alone. Rows that share a
    ``doc_id`` get their common means.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    spark, counts = docs.sparkSession, materialize(token_counts(docs))
    classes = F.col("token").bitwiseAND(F.lit((1 << CLASS_BITS) - 1))
    sizes = counts.where("n > 0").groupBy(classes.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toArrow()
    others = np.zeros((2, 1 << CLASS_BITS), np.int64)
    others[:, sizes["class"].to_numpy()] = sizes["n"].to_numpy(), sizes["distinct"].to_numpy()
    known, distinct = map(int, others.sum(1))
    listed = most_frequent(counts)
    top = np.sort(np.lexsort((listed[0], -listed[1]))[:FREQUENT])
    tokens, times = listed[0][top], listed[1][top]
    np.subtract.at(others, (slice(None), (tokens & np.uint64((1 << CLASS_BITS) - 1)).astype(np.int64)), np.stack([times, np.ones_like(times)]))
    # A small vocabulary has fewer classes, about one for each token.
    others = others.reshape(2, -1, 1 << min(CLASS_BITS, (distinct - len(tokens)).bit_length())).sum(1)
    shared = spark.sparkContext.broadcast(Code.build(tokens, times, others[0]))

    scores = mixed_scores(context_events(docs, shared, known // GROUP_TOKENS + 1), shared)
    zero = [F.lit(0).cast("long").alias(name) for name in ("rows", "n_tokens", "n_known")]
    sums = (unigram_sums(docs, counts, shared, spark.sparkContext.broadcast(listed), others.sum(0) + 1, known, distinct)
            .unionByName(scores.select("doc_id", *zero, F.lit(0.0).alias("base_score"), "score"))
            .groupBy(F.col("doc_id").alias("id")).agg(*[F.sum(c).alias(c) for c in ("rows", "n_tokens", "n_known", "base_score", "score")]))
    share = lambda name: F.col(name) / F.col("rows")
    return (docs.select("doc_id", "held_out").join(sums, F.col("doc_id").eqNullSafe(F.col("id")))
            .select("doc_id", "held_out", share("n_tokens").cast("long").alias("n_tokens"), share("n_known").cast("long").alias("n_known"),
                    F.lit(known).cast("long").alias("train_tokens"), share("base_score").alias("base_score"), share("score").alias("score")))
