"""Nearest vectors by cosine with learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into partitions of about equal size with as many
edges inside as possible, and a small classifier learns which partition a vector belongs to. It places every
vector in one partition and routes each query to the most probable ones, where cosines are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.frames import arrow_map, ship_package
from harvestry.session import materialize

SAMPLE, PARTITIONS, LINKS, RECALL = 8192, 32, 10, 0.95
BLOCK, QUERY_BLOCK = 4096, 1024


def neighbour_graph(unit: np.ndarray, links: int = LINKS) -> np.ndarray:
    """Indices of the ``links`` nearest other rows of each unit vector."""
    links = min(links, len(unit) - 1)
    found = []
    for at in range(0, len(unit), 1024):
        close = unit[at : at + 1024] @ unit.T
        close[np.arange(len(close)), np.arange(at, at + len(close))] = -2
        found.append(np.argpartition(-close, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def balanced_cut(graph: np.ndarray, unit: np.ndarray, parts: int, rounds: int = 12, slack: float = 1.15) -> np.ndarray:
    """Partition of each node: nodes move to where most of their neighbours are while there is room."""
    n, rng = len(graph), np.random.default_rng(7)
    room = int(np.ceil(slack * n / parts))
    seeds = [int(rng.integers(n))]
    nearest = unit @ unit[seeds[0]]
    while len(seeds) < parts:
        seeds.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, unit @ unit[seeds[-1]])
    wish = (unit @ unit[seeds].T).astype(np.float64)
    for _ in range(rounds):
        label, free = np.full(n, -1), np.full(parts, room)
        choice = np.argsort(-wish, axis=1, kind="stable")
        for rank in range(parts):
            open_nodes = np.flatnonzero(label < 0)
            open_nodes = open_nodes[np.argsort(-wish[open_nodes, choice[open_nodes, rank]], kind="stable")]
            for part in range(parts):
                taken = open_nodes[choice[open_nodes, rank] == part][: free[part]]
                label[taken] = part
                free[part] -= len(taken)
        inside = np.zeros((n, parts))
        np.add.at(inside, (np.repeat(np.arange(n), graph.shape[1]), label[graph].ravel()), 1.0)
        np.add.at(inside, (graph.ravel(), np.repeat(label, graph.shape[1])), 1.0)
        wish = inside + 0.5 * (label[:, None] == np.arange(parts))
    return label


def fit_router(unit: np.ndarray, wanted: np.ndarray, hidden: int = 128, rounds: int = 30) -> list[np.ndarray]:
    """A network with one hidden layer that tells how a vector's neighbours spread over the partitions.

    ``wanted`` has these shares for each row. Adam, batches of 256.
    """
    parts = wanted.shape[1]
    rng = np.random.default_rng(11)
    weights = [rng.normal(0, (2 / unit.shape[1]) ** 0.5, (unit.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, parts)), np.zeros(parts)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    scaled = unit * unit.shape[1] ** 0.5
    for _ in range(rounds):
        order = rng.permutation(len(unit))
        for at in range(0, len(order), 256):
            x, y = scaled[order[at : at + 256]], wanted[order[at : at + 256]]
            h = np.maximum(0, x @ weights[0] + weights[1])
            p = np.exp((z := h @ weights[2] + weights[3]) - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p = (p - y) / len(y)
            back = (p @ weights[2].T) * (h > 0)
            step += 1
            for i, g in enumerate((x.T @ back, back.sum(0), h.T @ p, p.sum(0))):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                weights[i] = weights[i] - 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return weights


def route(weights: list[np.ndarray], unit: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` most probable partitions of each vector, best first."""
    hidden = np.maximum(0, unit * unit.shape[1] ** 0.5 @ weights[0] + weights[1])
    return np.argsort(-(hidden @ weights[2] + weights[3]), axis=1, kind="stable")[:, :probes]


def fit(unit: np.ndarray, partitions: int = PARTITIONS, recall: float = RECALL, k: int = 5) -> tuple[list[np.ndarray], int]:
    """The router, and the number of partitions that a query must visit to find ``recall`` of its ``k`` nearest.

    A quarter of the rows is kept out of the fit to measure that against a full search.
    """
    asked, unit = unit[: len(unit) // 4], unit[len(unit) // 4 :]
    partitions = max(1, min(partitions, len(unit) // (4 * LINKS)))
    shares = np.zeros((len(unit), partitions))
    if partitions > 1:
        graph = neighbour_graph(unit)
        label = balanced_cut(graph, unit, partitions)
        np.add.at(shares, (np.repeat(np.arange(len(unit)), graph.shape[1]), label[graph].ravel()), 1.0)
        shares[np.arange(len(unit)), label] += 1
    else:
        shares[:] = 1.0
    router = fit_router(unit, shares / shares.sum(1, keepdims=True))
    if partitions == 1 or not len(asked):
        return router, partitions
    home, order = route(router, unit, 1)[:, 0], route(router, asked, partitions)
    best = np.argsort(-(asked @ unit.T), axis=1)[:, :k]
    visits = np.argmax(order[:, None, :] == home[best][:, :, None], axis=2) + 1
    return router, int(np.ceil(np.quantile(visits, recall, method="higher")))


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _top(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query; equal vectors get equal scores whatever their place."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(vectors):
        vectors = vectors.sort_values("vec_id", kind="stable")
        ids, rows = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_numpy()).astype(np.float64)
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        norms = np.sqrt((rows * rows).sum(1))
        close = asked @ (rows / norms[:, None]).T
        for query, vector, near in zip(queries["vec_id"].to_numpy(), asked, close):
            near[ids == query] = -np.inf
            least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
            shortlist = np.flatnonzero(near >= max(least, -2) - 1e-9 * np.sqrt((vector * vector).sum()))
            exact = (rows[shortlist] * vector).sum(1) / (norms[shortlist] * np.sqrt((vector * vector).sum()))
            best = np.lexsort((ids[shortlist], -exact))[:k]
            out["query_id"] += [query] * len(best)
            out["vec_id"] += ids[shortlist][best].tolist()
            out["score"] += exact[best].tolist()
    return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, partitions: int = PARTITIONS, recall: float = RECALL, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest rows found for each query row, as ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells its query rows. Vectors that are null, zero
    or hold a null or non-finite component take no part, nor do rows without ``vec_id``. Rows sharing a
    ``vec_id`` are one item, which counts with its best score. Ties go to the smaller ``vec_id``. The model is
    fitted on ``sample`` vectors at most; every vector is indexed.
    """
    spark = vectors.sparkSession
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    valid = vectors.where("vec_id is not null and embedding is not null").where(finite).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    fitted = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()
    found = "query_id long, rank int, vec_id long, score double"
    if not fitted.num_rows:
        return spark.createDataFrame([], found)
    unit = _matrix(fitted["vector"])
    unit = unit / np.sqrt((unit * unit).sum(1, keepdims=True))
    weights, probes = fit(unit, partitions, recall, k)
    partitions = len(weights[-1])

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch["vector"])
                parts = route(weights, rows / np.sqrt((rows * rows).sum(1, keepdims=True)), probes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts.tolist(), pa.list_(pa.int32()))], names=[*batch.schema.names, "parts"])

    placed = materialize(arrow_map(valid, place, "vec_id long, vector array<double>, asked boolean, parts array<int>"))
    stored = {r["part"]: r["count"] for r in placed.groupBy(F.col("parts")[0].alias("part")).count().collect()}
    asked = {r["part"]: r["count"] for r in placed.where("asked").select(F.explode("parts").alias("part")).groupBy("part").count().collect()}
    blocks = F.array(*[F.lit(-(-stored.get(part, 1) // BLOCK)) for part in range(partitions)])
    query_blocks = F.array(*[F.lit(-(-asked.get(part, 1) // QUERY_BLOCK)) for part in range(partitions)])
    block = lambda count, of: F.pmod(F.xxhash64("vec_id", F.lit(of)), count[F.col("part")]).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count[F.col("part")] - 1))
    data = (placed.select("vec_id", "vector", F.col("parts")[0].alias("part")).withColumn("block", block(blocks, "row"))
            .withColumn("query_block", every(query_blocks)))
    queries = (placed.where("asked").select("vec_id", "vector", F.explode("parts").alias("part"))
               .withColumn("query_block", block(query_blocks, "query")).withColumn("block", every(blocks)))
    ship_package(spark)
    key = ["part", "block", "query_block"]
    hits = queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(lambda q, v: _top(q, v, k), "query_id long, vec_id long, score double")
    best = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
