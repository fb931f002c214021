"""Similarity digests of documents from their least probable byte windows.

The entropy of every window of ``WINDOW`` bytes is known exactly from running counts. Over the whole corpus,
the rarer an entropy value, the more telling a window that has it. Within each stretch of ``STRETCH`` windows
the rarest one wins, and windows that win often become features. They enter a chain of Bloom filters, each
closed at ``FEATURES`` features; two digests are compared by the bits that their filters share beyond chance.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.bytetext import SpanHasher, text_chunks
from harvestry.llm.frames import arrow_map

WINDOW, STRETCH, LEAST_WINS = 32, 64, 16
FILTER_BYTES, FEATURES, PROBES = 256, 128, 5
LEVELS = 1001
_TERM = np.round(np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * (LEVELS - 1) / (WINDOW * np.log2(WINDOW))).astype(np.int32)
_STEP = np.diff(_TERM)
_CHUNK = 512 << 10


def spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with ``STRETCH + WINDOW`` bytes between them, their new starts, and which positions hold a window."""
    sizes, gap = np.diff(offsets), STRETCH + WINDOW
    starts = offsets[:-1] + gap * np.arange(len(sizes))
    out = np.zeros(len(data) + gap * len(sizes) + gap, np.uint8)
    out[np.arange(len(data)) + np.repeat(starts - offsets[:-1], sizes)] = data
    edges = np.zeros(len(out) + 1, np.int8)
    some = sizes >= WINDOW
    edges[starts[some]] += 1
    edges[starts[some] + sizes[some] - WINDOW + 1] -= 1
    return out, starts, np.cumsum(edges[:-1], dtype=np.int8).astype(bool)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """A whole number for each window start: highest for one repeated byte, 0 for all bytes distinct.

    It is ``sum(c * log2(c))`` over the window's byte counts, which falls as entropy rises. Sliding by one byte
    changes two counts, and these are the numbers of equal bytes just before the new and after the old one.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    changes = _STEP[before[WINDOW:]] - _STEP[after[:-WINDOW]]
    first = _TERM[np.bincount(data[:WINDOW], minlength=256)].sum()
    return np.concatenate(([first], first + np.cumsum(changes)))


def _histogram(batches):
    totals = np.zeros(LEVELS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch["text"], _CHUNK):
            out, _, valid = spaced(data, offsets)
            levels = entropy_levels(out)
            totals += np.bincount(levels[valid[: len(levels)]], minlength=LEVELS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS), pa.int32()), pa.array(totals, pa.int64())], names=["level", "n"])


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level, rarest first, counted over all windows of all texts of ``docs``."""
    counts = np.zeros(LEVELS, np.int64)
    for row in (arrow_map(docs.select(F.col("text").cast("string")), _histogram, "level int, n long")
                .groupBy("level").agg(F.sum("n").alias("n")).collect()):
        counts[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    return ranks


def digests(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text. A text shorter than a window is one feature; an empty one has none."""
    found: list[bytes] = []
    for _, _, data, offsets in text_chunks(texts, _CHUNK):
        out, starts, valid = spaced(data, offsets)
        levels = entropy_levels(out)
        valid = valid[: len(levels)]
        order = np.where(valid, ranks[levels], LEVELS)
        best = (order << 32) + np.arange(len(order))
        width = 1
        while width < STRETCH:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        best = best[(best >> 32) < LEVELS] & 0xFFFFFFFF
        edge = np.flatnonzero(np.concatenate(([True], best[1:] != best[:-1]))) if len(best) else np.zeros(0, np.int64)
        wins = np.diff(np.append(edge, len(best)))
        sizes = np.diff(offsets)
        picked = best[edge][wins >= LEAST_WINS]
        # Texts in which no window wins often enough are told by their first one, or by all they have.
        owner = np.searchsorted(starts, picked, "right") - 1
        bare = np.setdiff1d(np.flatnonzero(sizes > 0), owner)
        begin = np.concatenate([picked, starts[bare]])
        end = np.concatenate([picked + WINDOW, starts[bare] + np.minimum(sizes[bare], WINDOW)])
        owner = np.concatenate([owner, bare])
        order = np.argsort(owner, kind="stable")
        owner, hashes = owner[order], SpanHasher(out)(begin[order], end[order])
        counts = np.bincount(owner, minlength=len(sizes))
        filters = -(-counts // FEATURES)
        first = np.cumsum(filters) - filters
        place = first[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) // FEATURES
        bits = np.zeros((int(filters.sum()), FILTER_BYTES * 8), np.uint8)
        for probe in range(PROBES):
            bits[place, (hashes >> np.uint64(11 * probe)) & np.uint64(FILTER_BYTES * 8 - 1)] = 1
        packed = np.packbits(bits, axis=1)
        found += [packed[a : a + n].tobytes() for a, n in zip(first.tolist(), filters.tolist())]
    return found


def likeness(one: bytes, other: bytes) -> float:
    """Share of bits in common beyond chance, 0 to 1: the mean, over the filters of the shorter digest, of the
    best match in the longer one. Equal digests have 1, empty texts included; empty and non-empty ones have 0."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = sorted((np.unpackbits(np.frombuffer(x, np.uint8)).reshape(-1, FILTER_BYTES * 8).astype(np.float32) for x in (one, other)), key=len)
    ones_a, ones_b = a.sum(1)[:, None], b.sum(1)[None, :]
    chance = ones_a * ones_b / (FILTER_BYTES * 8)
    most = np.minimum(ones_a, ones_b)
    score = np.clip((a @ b.T - chance) / np.maximum(most - chance, 1e-6), 0, 1)
    return float(score.max(axis=1).mean())


def fingerprints(docs: DataFrame, ranks: np.ndarray, names: dict[str, str], pairs: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Adds a digest (base64 text) for each text column in ``names`` and drops the text columns.

    ``names`` maps text columns to digest columns; ``pairs`` maps a new column to two text columns whose
    likeness it gets. Null texts count as empty. Equal texts have equal digests.
    """
    pairs, types = pairs or {}, dict(docs.dtypes)
    texts = sorted({*names, *(x for pair in pairs.values() for x in pair)})
    rest = [name for name in docs.columns if name not in {*texts, *names.values(), *pairs}]

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                columns = [batch[name].cast(pa.large_string()).fill_null("") for name in texts]
                # A text that stands in several rows or columns is digested once.
                distinct = pa.chunked_array(columns).combine_chunks().dictionary_encode()
                made = digests(distinct.dictionary, ranks)
                which = distinct.indices.to_numpy().reshape(len(texts), -1)
                of = {name: [made[i] for i in which[k]] for k, name in enumerate(texts)}
                yield pa.RecordBatch.from_arrays(
                    [*[batch[name] for name in rest], *[pa.array([base64.b64encode(x).decode() for x in of[name]]) for name in names],
                     *[pa.array([likeness(a, b) for a, b in zip(of[one], of[other])], pa.float64()) for one, other in pairs.values()]],
                    names=[*rest, *names.values(), *pairs])

    schema = ", ".join([*[f"`{name}` {types[name]}" for name in rest], *[f"`{name}` string" for name in names.values()],
                        *[f"`{name}` double" for name in pairs]])
    return arrow_map(docs.select(*[F.col(f"`{name}`") for name in rest], *[F.col(f"`{name}`").cast("string") for name in texts]), run, schema)
