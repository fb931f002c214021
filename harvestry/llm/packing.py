"""Packing of tokenized documents into sequences of a fixed window with little padding.

A document longer than the window fills whole windows, and its rest is a piece like any short document. The
histogram of piece lengths (in bins) is the right-hand side of a non-negative least-squares problem whose
columns are all combinations of up to three bins that fill a window; the solution says how often each
combination is used. Groups of pieces then draw these combinations in proportion, and what rounding leaves
over is packed greedily, largest piece first, into the fullest sequence that still has room.
"""

from __future__ import annotations

import bisect
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.frames import ship_package
from harvestry.llm.tokens import END_ID, encoded
from harvestry.session import arrow_rows, materialize

WINDOW, BINS, GROUP_PIECES = 2048, 128, 8192
TEXTS_AT_ONCE = 512  # documents that Python gets in one batch


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: each document's ids and ``end_id``, cut at multiples of
    ``window``. ``ids`` holds them as little-endian unsigned 32-bit integers. A null text is empty, and so is
    one piece of the end token alone."""

    def rows(doc_ids, ids, bounds):
        sizes = np.diff(bounds) + 1
        closed = np.insert(ids, bounds[1:], end_id).astype("<u4")
        pieces = -(-sizes // window)
        of = np.repeat(np.arange(len(sizes)), pieces)
        start = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
        length = np.minimum(window, sizes[of] - start)
        upto = np.concatenate(([0], np.cumsum(length))).astype(np.int32) * 4
        blob = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(upto.tobytes()), pa.py_buffer(closed.tobytes())])
        return {"doc_id": doc_ids.take(pa.array(of)), "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "doc_tokens": pa.array(sizes[of], pa.int64()), "ids": blob}

    return encoded(docs, tokenizer, rows, "doc_id long, start long, length long, doc_tokens long, ids binary")


@lru_cache(None)
def combinations(bins: int = BINS) -> np.ndarray:
    """All multisets of one to three bins (1 to ``bins``, 0 for none) that fill ``bins`` exactly, largest first."""
    return np.array([(a, b, bins - a - b) for a in range(1, bins + 1) for b in range(0, min(a, bins - a) + 1)
                     if 0 <= bins - a - b <= b])


def combination_counts(histogram: np.ndarray, rounds: int = 3000) -> np.ndarray:
    """Repeat counts ``x >= 0`` of :func:`combinations` minimising ``|A x - histogram|``.

    ``histogram[k]`` counts the pieces of bin ``k + 1``. Accelerated projected gradient steps.
    """
    bins = len(histogram)
    parts = combinations(bins)
    matrix = np.zeros((bins + 1, len(parts)))
    for column in parts.T:
        np.add.at(matrix, (column, np.arange(len(parts))), 1.0)
    matrix = matrix[1:]
    goal = histogram / max(1.0, histogram.sum())
    step = 1.0 / np.linalg.norm(matrix @ matrix.T, 2)
    x = seen = np.zeros(len(parts))
    momentum = 1.0
    for _ in range(rounds):
        new = np.maximum(0.0, seen - step * (matrix.T @ (matrix @ seen - goal)))
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        seen, x, momentum = new + (momentum - 1) / after * (new - x), new, after
    return x * histogram.sum()


def pack_group(lengths: np.ndarray, mix: np.ndarray, window: int = WINDOW, bins: int = BINS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece of one group; ``mix`` has the combinations' counts per piece."""
    width = window // bins
    which = -(-lengths // width)
    stacks = [[] for _ in range(bins + 1)]
    for piece in np.argsort(lengths, kind="stable").tolist():
        stacks[which[piece]].append(piece)
    sequences: list[list[int]] = []
    wanted = np.floor(mix * len(lengths)).astype(int)
    parts = combinations(bins)
    for j in np.argsort(-wanted, kind="stable")[: int((wanted > 0).sum())]:
        own = [b for b in parts[j].tolist() if b]
        for _ in range(wanted[j]):
            taken = []
            for b in own:
                if stacks[b]:
                    taken.append(stacks[b].pop())
            if len(taken) < len(own):
                for piece in taken:
                    stacks[which[piece]].append(piece)
                break
            sequences.append(taken)
    room = sorted((window - int(lengths[s].sum()), i) for i, s in enumerate(sequences))
    for piece in sorted((p for stack in stacks for p in stack), key=lambda p: (-lengths[p], p)):
        need = int(lengths[piece])
        at = bisect.bisect_left(room, (need, -1))
        left, i = room.pop(at) if at < len(room) else (window, len(sequences))
        if i == len(sequences):
            sequences.append([])
        sequences[i].append(piece)
        bisect.insort(room, (left - need, i))
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, sequence in enumerate(sequences):
        at = 0
        for piece in sequence:
            number[piece], offset[piece] = i, at
            at += int(lengths[piece])
    return number, offset


def pack(pieces: DataFrame, window: int = WINDOW, bins: int = BINS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, start, length`` and any other columns).

    Pieces go in groups of about ``group_pieces`` by the hash of their document and start, so memory is bounded
    and no group depends on another. The histogram sent to the driver has at most ``bins`` rows. Binary columns,
    the ids for instance, are not handed to Python: they join their pieces once these have a place.
    """
    ship_package(pieces.sparkSession)
    columns = pieces.columns
    content = [name for name, kind in pieces.dtypes if kind == "binary"]
    if content:
        pieces = pieces.withColumn("piece number", F.monotonically_increasing_id())
    with arrow_rows(pieces.sparkSession, TEXTS_AT_ONCE):
        pieces = materialize(pieces)
    width = window // bins
    histogram = np.zeros(bins)
    for row in pieces.groupBy(F.ceil(F.col("length") / width).alias("bin")).count().collect():
        histogram[row["bin"] - 1] = row["count"]
    total = histogram.sum()
    mix = combination_counts(histogram) / max(1.0, total)
    groups = max(1, round(total / group_pieces))
    light = pieces.drop(*content)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable")
        number, offset = pack_group(group["length"].to_numpy(), mix, window, bins)
        return group.assign(sequence_id=group.pop("part").to_numpy().astype(np.int64) * (1 << 32) + number, offset=offset)

    schema = ", ".join([*[f"`{name}` {kind}" for name, kind in light.dtypes], "sequence_id long, offset long"])
    placed = (light.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
              .groupBy("part").applyInPandas(place, schema))
    if content:
        placed = placed.join(pieces.select("`piece number`", *[f"`{name}`" for name in content]), "piece number")
    return placed.select(*[f"`{name}`" for name in columns], "sequence_id", "offset")
