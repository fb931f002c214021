"""Groups of documents whose word shingles overlap, by an exact set-similarity join.

The join works on a token-group matrix. Documents are partitioned into groups of similar ones, and each group
is stored as the union of its documents' tokens. A document can only have a partner in a group that holds
enough of its tokens, so this count bounds its overlap with all members at once, and only qualifying groups
are opened. Two facts keep the matrix small: documents with equal sets are one class, and two sets of
similarity ``t`` share at least ``k`` of the first ``(1 - t) * n + k`` tokens in any fixed order, so only those
are stored. ``k`` grows with the set, so that one passage in common opens nothing, and the order puts tokens
last that many documents hold.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.bytetext import Words, shingle_hashes, text_chunks
from harvestry.operators.components import components
from harvestry.llm.frames import arrow_map
from harvestry.session import materialize

WIDTH, PERCENT = 5, 80
COMMON, COMMON_SHARE = 3, 16
FREQUENT = 1000
LEADERS, TURNS, WORTH_A_TURN = 3, 4, 50
MEMBERS = 256
CHUNK = 1 << 19


def _sets(texts, width):
    """The distinct shingle hashes of each text."""
    for _, _, data, offsets in text_chunks(texts, CHUNK):
        hashes, runs = shingle_hashes(Words(data, offsets), width)
        ends = np.cumsum(runs)
        for start, end in zip((ends - runs).tolist(), ends.tolist()):
            yield np.unique(hashes[start:end])


def frequent_shingles(docs: DataFrame, width: int = WIDTH) -> np.ndarray:
    """Shingles that about one document in ``FREQUENT`` or more holds. As documents have a bounded mean size,
    so has this list. It only sets the order of tokens, which no result depends on."""

    def count(batches):
        for batch in batches:
            if batch.num_rows:
                found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *_sets(batch["text"], width)]), return_counts=True)
                many = n >= max(3, batch.num_rows // (2 * FREQUENT))
                yield pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(n[many], pa.int64())], names=["token", "n"])

    least = docs.count() // FREQUENT
    rows = arrow_map(docs.select("text"), count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= max(3, least))
    return np.sort(rows.select("token").toArrow()["token"].to_numpy().view(np.uint64))


def shingle_sets(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, frequent: np.ndarray | None = None) -> DataFrame:
    """``doc_id, n_shingles, digest`` of each document's set, and with ``frequent`` also its first tokens."""

    def run(batches):
        for batch in batches:
            sizes, digests, firsts = [], [], []
            for tokens in _sets(batch["text"], width):
                n = len(tokens)
                sizes.append(n)
                digests.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest())
                if frequent is not None:
                    if len(frequent):
                        common = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
                        tokens = np.concatenate([tokens[~common], tokens[common]])
                    firsts.append(tokens[: n - -(-percent * n // 100) + COMMON + n // COMMON_SHARE].view(np.int64))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            if frequent is not None:
                columns.append(pa.array(firsts, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "first"][: len(columns)])

    return arrow_map(docs, run, "doc_id long, n_shingles long, digest binary" + (", first array<long>" if frequent is not None else ""))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough, counted exactly."""

    def compare(batches):
        for batch in batches:
            keep = []
            for one, other in zip(batch["one"].to_pylist(), batch["other"].to_pylist()):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("one")), "a")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("other")), "b"))
    return materialize(arrow_map(joined.select("a", "b", "one", "other"), compare, "a long, b long"))


def _grouped(entries: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``entries`` of the tokens that several groups hold, each with its document's ``group``."""
    if groups is None:
        return entries.withColumn("group", F.col("doc_id"))
    rows = materialize(entries.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                       .withColumn("group", F.coalesce("label", "doc_id")).drop("label"))
    several = rows.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return rows.join(several.select("token"), "token")


def _leaders(rows: DataFrame, turn: int) -> DataFrame:
    """Each document with the few leaders of other groups that share most of its tokens.

    A token's leaders are in the first and the last group that hold it. Which member leads changes every turn.
    """
    chosen = F.struct("group", F.xxhash64("doc_id", F.lit(turn)).alias("draw"), F.col("doc_id").alias("leader"))
    leaders = rows.groupBy("token").agg(F.min(chosen).alias("low"), F.max(chosen).alias("high"))
    offers = (rows.join(leaders, "token").select("doc_id", "need", "group", F.explode(F.array("low", "high")).alias("of"))
              .where("of.group <> group").groupBy("doc_id", "need", F.col("of.leader").alias("leader"))
              .agg(F.count("*").alias("shares")).where("2 * shares >= need"))
    best = Window.partitionBy("doc_id").orderBy(F.col("shares").desc(), "leader")
    return materialize(offers.withColumn("place", F.row_number().over(best)).where(F.col("place") <= LEADERS).select("doc_id", "leader", "place"))


def _cells(opened: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who is compared with whom: documents that ask and members that are held, by ``held_by, part, block, ask``.

    Both sides of a cell have about ``MEMBERS`` documents at most. A circle's large groups are parts of their own,
    which no document of the same group asks; its small groups share one part.
    """
    parts = members.groupBy("held_by", "group").agg(F.count("*").alias("n")).withColumn(
        "part", F.when(F.col("n") > MEMBERS, F.col("group").cast("string")).otherwise(""))
    blocks = parts.groupBy("held_by", "part").agg(
        F.ceil(F.sum("n") / MEMBERS).cast("int").alias("blocks"), F.min("group").alias("low"), F.max("group").alias("high"))
    # A part in which all documents are of one group has nothing new for that group.
    asking = opened.join(blocks, "held_by").where("low < group or high > group").select("doc_id", "group", "held_by", "part", "blocks")
    asks = asking.groupBy("held_by", "part", "blocks").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("asks"))
    share = lambda of: F.pmod(F.xxhash64("doc_id"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    columns = ["doc_id", "group", "held_by", "part"]
    return (asking.join(asks.drop("blocks"), ["held_by", "part"]).select(*columns, every("blocks").alias("block"), share("asks").alias("ask")),
            members.join(parts.drop("n"), ["held_by", "group"]).join(asks, ["held_by", "part"])
            .select(*columns, share("blocks").alias("block"), every("asks").alias("ask")))


def _links_across(rows: DataFrame, circles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All missing connections between groups, by the token-group matrix.

    The matrix has documents by circle: those whose tokens the same leader shares most. It tells how many of a
    document's tokens a circle holds. Circles that hold enough are opened: the document is compared with their
    members of other groups, block by block. One link to each other group in a block is enough to join them.
    """
    rows = materialize(rows.join(circles, "doc_id", "left").withColumn("circle", F.coalesce("circle", "doc_id")))
    matrix = rows.select("token", F.col("circle").alias("held_by")).distinct()
    opened = materialize(rows.join(matrix, "token").groupBy("doc_id", "group", "need", "held_by")
                         .agg(F.count("*").alias("shares")).where("shares >= need").select("doc_id", "group", "held_by"))
    queries, members = _cells(opened, materialize(rows.select("doc_id", "group", F.col("circle").alias("held_by")).distinct()))

    cell = ("held_by", "part", "block", "ask")

    def with_sets(df: DataFrame, name: str):
        own = sets.select(F.col("doc_id").alias(f"{name}_id"), F.col("tokens").alias(f"{name}_tokens"))
        return df.join(own, F.col("doc_id") == F.col(f"{name}_id")).select(
            *[F.col(c).alias(f"{name}_{c}") for c in (*cell, "group")], f"{name}_id", f"{name}_tokens").groupBy(*[f"{name}_{c}" for c in cell])

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            each = [np.frombuffer(x, np.uint64) for x in held["held_tokens"]]
            sizes, groups, ids = np.array([len(x) for x in each]), held["held_group"].to_numpy(), held["held_id"].to_numpy()
            tokens, owner = np.concatenate(each), np.repeat(np.arange(len(each)), sizes)
            for doc_id, group, own in zip(asked["asked_id"], asked["asked_group"], asked["asked_tokens"]):
                own = np.frombuffer(own, np.uint64)
                at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
                both = np.bincount(owner[own[at] == tokens], minlength=len(each))
                hits = np.flatnonzero((100 * both >= percent * (len(own) + sizes - both)) & (groups != group))
                found += [(int(ids[hits[i]]), int(doc_id)) for i in np.unique(groups[hits], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return materialize(with_sets(queries, "asked").cogroup(with_sets(members, "held")).applyInPandas(compare, "a long, b long"))


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    A set holds the distinct runs of ``width`` words (A-Z lowered); a text of fewer words is one run. Two
    documents link when their sets' intersection is at least ``percent`` hundredths of their union, and
    ``component_id`` is the smallest ``doc_id`` that links reach. Documents without words have 0 shingles and
    link with nothing. Repeated rows have equal results; a row without ``doc_id`` belongs to the component of
    its text if another document has one, and else has a null ``component_id``. Rows that share a ``doc_id`` are
    one document with the links of all their texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequent = frequent_shingles(docs, width)
    classes = materialize(shingle_sets(docs, width, percent, frequent).where("n_shingles > 0 and doc_id is not null")
                          .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("first").alias("first")))
    entries = classes.select(F.explode("first").alias("token"), "doc_id")
    shared = entries.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1").select("token")
    entries = materialize(entries.join(shared, "token"))
    # A partner has at least this many tokens, and that many of its first ones are common to both.
    least = F.ceil(F.col("n") * percent / 100).cast("int")
    need = F.least(least, F.floor(least / COMMON_SHARE).cast("int") + COMMON)
    involved = materialize(entries.groupBy("doc_id").agg(F.count("*").alias("shares")).join(classes.select("doc_id", "n"), "doc_id")
                           .withColumn("need", need).where("shares >= need").select("doc_id", F.col("n").cast("int").alias("n"), "need"))

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s.tobytes() for s in _sets(batch["text"], width)], pa.binary())], names=["doc_id", "tokens"])

    sets = materialize(arrow_map(docs.join(involved, "doc_id", "left_semi"), pack, "doc_id long, tokens binary"))
    entries = entries.join(involved, "doc_id")

    links, groups, circles = None, None, None
    for turn in range(TURNS):
        leaders = _leaders(_grouped(entries, groups), turn)
        if circles is None:
            circles = leaders.where("place = 1").select("doc_id", F.col("leader").alias("circle"))
        found = _linked(leaders.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct(), sets, percent)
        n_found = found.count()
        if n_found:
            links = found if links is None else links.unionAll(found)
            groups = components(links)
        # Turns only save comparisons in the matrix, which finds every link they leave.
        if n_found * WORTH_A_TURN < leaders.count():
            break
    more = _links_across(_grouped(entries, groups), circles, sets, percent)
    if not more.isEmpty():
        groups = components(more if links is None else links.unionAll(more))
    if groups is None:
        groups = docs.sparkSession.createDataFrame([], "node long, label long")

    labelled = classes.select("digest", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("label", "doc_id").alias("label"))
    return (shingle_sets(docs, width, percent).join(labelled, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("doc_id")).alias("component_id")))
