"""Vectorised byte-level text helpers shared by the training-data operators.

A *chunk* is a run of whole texts concatenated into one byte buffer. Words are maximal runs of bytes
outside ``[\\x20\\x09-\\x0D]``; upper-case ASCII letters are lowered. All hashes are 64-bit fingerprints of
byte spans, taken from one prefix sum per chunk, so the cost per text byte does not depend on how many
spans are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixing, so that any bits of the result may serve as a hash."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(1 << size.bit_length(), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[name] = table
    return table[:size]


def drop_powers() -> None:
    """Drops the tables of powers, which are as long as the longest chunk so far and quick to make anew."""
    _powers.clear()


class SpanHasher:
    """64-bit hashes of any spans ``[start, end)`` of one buffer."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        sums = self.sums[1:]
        np.take(_BYTE_VALUES, data, out=sums, mode="clip")
        sums *= _power_table("up", _BASE, len(data))
        np.cumsum(sums, out=sums)
        self.down = _power_table("down", _BASE_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields ``(first, last, data, offsets)``: rows ``first`` to ``last - 1`` as bytes; a null text is empty.

    Texts are never cut: one longer than ``limit`` makes a chunk of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """The words of a chunk, joined by single spaces in ``data``.

    ``start`` and ``end`` delimit each word in ``data``; ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        space = _SPACE[data]
        before = np.ones(len(data), bool)
        before[1:] = space[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        before[inner] = True
        starts = np.flatnonzero(before & ~space)
        after = np.ones(len(data), bool)
        after[:-1] = before[1:] if len(data) else after[:-1]
        ends = np.flatnonzero((after | np.append(space[1:], True)[: len(data)]) & ~space) + 1
        self.first = np.searchsorted(starts, offsets)
        lengths = ends - starts
        self.start = np.zeros(len(starts), np.int64)
        np.cumsum(lengths[:-1] + 1, out=self.start[1:]) if len(starts) else None
        self.end = self.start + lengths
        joined = np.full(int(self.end[-1]) if len(starts) else 0, 0x20, np.uint8)
        kept = ~space
        place = np.arange(len(data), dtype=np.int64)[kept] + np.repeat(self.start - starts, lengths)
        joined[place] = _LOWER[data[kept]]
        self.data = joined


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words and the number of runs of each text.

    A text of fewer words has its whole word sequence as its only run; one without words has none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.repeat(words.first[:-1] - np.concatenate(([0], np.cumsum(runs)[:-1])), runs) + np.arange(runs.sum())
    last = np.minimum(first + width, np.repeat(words.first[1:], runs)) - 1
    return SpanHasher(words.data)(words.start[first], words.end[last]), runs
