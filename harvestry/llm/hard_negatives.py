"""Hard negatives: rows of another label that score nearly as high for an anchor as one of its best matches.

All scores are exact inner products of integer vectors, by the method of the Four Russians. For every eight
dimensions of an anchor, the sums of all 256 subsets of its components are computed once. A candidate is stored
as bit planes: one byte says which of eight dimensions have a certain bit set. That byte looks up the subset's
sum, and sums of all planes, each shifted by its place, add up to the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.frames import arrow_map, map_groups, shuffle_partitions
from harvestry.session import materialize

SCALE = 256
SLICE, SMALL_SLICE, ANCHORS = 65_536, 1_024, 8_192
TOGETHER, STRIP = 64, 4_096
LARGEST = 1 << 62


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Rows of whole numbers as ``(rows, bits, dimensions / 8)`` bytes, the sign's plane first."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    planes = [np.packbits((values >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in reversed(range(bits))]
    return np.stack(planes, axis=1)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that ``bit_planes`` has packed."""
    values = -np.unpackbits(planes[:, 0], axis=1, bitorder="little").astype(np.int64)
    for at in range(1, planes.shape[1]):
        values = 2 * values + np.unpackbits(planes[:, at], axis=1, bitorder="little")
    return values


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``(dimensions / 8, 256, anchors)``: the sum of each subset of eight neighbouring components."""
    parts = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(parts), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products, a row for each anchor. They are exact if they fit 64 bits."""
    bound = int(np.abs(anchors).max(initial=0)) * anchors.shape[1]
    kind = next((kind for kind in (np.int16, np.int32) if bound <= np.iinfo(kind).max), np.int64)
    sums = subset_sums(anchors.astype(kind))
    out = np.empty((len(anchors), len(planes)), np.int64)
    for start in range(0, len(planes), STRIP):
        strip = planes[start : start + STRIP]
        total = np.zeros((len(strip), len(anchors)), np.int64)
        for at in range(planes.shape[1]):
            plane = np.zeros(total.shape, kind)
            for group, sums_of_group in enumerate(sums):
                plane += sums_of_group[strip[:, at, group]]
            total += total
            total += plane if at else -plane.astype(np.int64)
        out[:, start : start + STRIP] = total.T
    return out


def highest(values: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest ``values`` where ``among`` is true, highest first; of equal ones the first."""
    places = np.flatnonzero(among)
    if len(places) > k:
        found = values[places]
        least = np.partition(found, -k)[-k]
        above = places[found > least]
        places = np.concatenate((above, places[found == least][: k - len(above)]))
    return places[np.argsort(-values[places], kind="stable")]


def _scored(table: pa.Table, bits: int):
    """For each cell of ``table``, its anchors one by one: ``row, ids, labels, values`` of all candidates by id."""
    cells = table["cell"].to_numpy()
    for cell in np.unique(cells):
        rows = table.filter(pa.array(cells == cell)).sort_by("vec_id").combine_chunks()
        asks = rows["is_anchor"].to_numpy()
        held = rows["planes"].combine_chunks()
        planes = np.frombuffer(b"".join(held.to_pylist()), np.uint8).reshape(len(held), bits, -1)
        ids, labels, candidates = rows["vec_id"].to_numpy()[~asks], rows["label"].to_numpy()[~asks], planes[~asks]
        anchors, vectors = rows.filter(pa.array(asks)), from_planes(planes[asks])
        for start in range(0, len(vectors) if len(ids) else 0, TOGETHER):
            for row, values in zip(anchors.slice(start, TOGETHER).to_pylist(), scores(vectors[start : start + TOGETHER], candidates)):
                yield row, ids, labels, values


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[at] for row in rows], pa.int64()) for at in range(len(names))], names=names)


def _cells(packed: DataFrame, anchors: DataFrame, slices: int, blocks: int) -> DataFrame:
    """Every slice of the rows with every block of anchors, told by ``cell``."""
    of = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = packed.withColumn("slice", of(slices)).withColumn("block", every(blocks)).withColumn("is_anchor", F.lit(False))
    asks = anchors.withColumn("slice", every(slices)).withColumn("block", of(blocks)).withColumn("is_anchor", F.lit(True))
    return (held.unionByName(asks, allowMissingColumns=True).withColumn("cell", F.col("slice") * blocks + F.col("block")).drop("slice", "block"))


def _pack(vectors: DataFrame, bits: int, width: int) -> DataFrame:
    """``vec_id, label, planes, asks``; shorter vectors are filled up with zeros."""

    def pack(batches):
        for batch in batches:
            vectors = batch["embedding"]
            sizes = vectors.value_lengths().to_numpy()
            values = np.zeros((len(vectors), width), np.int64)
            floors = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False))
            values[np.arange(width) < sizes[:, None]] = np.clip(floors, -LARGEST, LARGEST - 1)
            planes = pa.array([row.tobytes() for row in bit_planes(values, bits)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], planes, batch["asks"]], names=["vec_id", "label", "planes", "asks"])

    return arrow_map(vectors, pack, "vec_id long, label long, planes binary, asks boolean")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` tells the anchors among its rows. A component ``x``
    counts as ``floor(256 * x)`` and a score is the inner product of two rows. An anchor's positives are the
    ``positives`` other rows of its label that score highest. For each, the ``negatives`` highest rows of another
    label are returned whose score is between ``low`` and ``high`` percent of the positive's; ties go to the
    smaller ``vec_id``. Anchors without positives, and positives without such rows, give none.

    Rows take no part without ``vec_id``, label or vector, or with a component that is null or not finite. Rows that
    repeat a ``vec_id`` count once, by the smallest label and vector. Scores must fit 64 bits.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    valid = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    largest = F.max(F.array_max(F.transform("embedding", F.abs)))
    rows, width, top = valid.agg(F.count("*"), F.max(F.size("embedding")), largest).first()
    spark = vectors.sparkSession
    if not width:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    bits = min(63, int(np.ceil(min(SCALE * top, LARGEST))).bit_length() + 1)
    once = _pack(valid, bits, width).groupBy("vec_id").agg(F.min(F.struct("label", "planes", "asks")).alias("row")).select("vec_id", "row.*")
    packed = materialize(once)
    anchors = packed.where("asks").drop("asks")
    packed = packed.drop("asks")
    slices = max(-(-rows // SLICE), min(4 * shuffle_partitions(spark), -(-rows // SMALL_SLICE)))
    blocks = max(1, -(-anchors.count() // ANCHORS))

    def match(table):
        for row, ids, labels, values in _scored(table, bits):
            best = highest(values, (labels == row["label"]) & (ids != row["vec_id"]), positives)
            yield _batch([(row["vec_id"], ids[at], values[at]) for at in best], ["anchor_id", "positive_id", "positive_score"])

    def oppose(table):
        for row, ids, labels, values in _scored(table, bits):
            found = []
            for positive in row["positives"]:
                score = positive["positive_score"]
                within = (labels != row["label"]) & (values >= -(-low * score // 100)) & (values <= high * score // 100)
                found += [(row["vec_id"], positive["positive_id"], ids[at], score, values[at]) for at in highest(values, within, negatives)]
            yield _batch(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def first(found, keys, score, tie, k):
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), tie)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    matches = map_groups(_cells(packed, anchors, slices, blocks), "cell", match, "anchor_id long, positive_id long, positive_score long")
    matches = first(matches, ["anchor_id"], "positive_score", "positive_id", positives)
    asked = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = map_groups(_cells(packed, anchors.join(asked, "vec_id"), slices, blocks), "cell", oppose,
                       "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
