"""Removal of lines that an earlier document already holds, with an index that grows batch by batch.

The index (:class:`LineRuns`) is a set of sorted runs of line digests, each with the document that owns the
line. A new batch anti-joins the runs, and what is left becomes a run of its own; once a level holds
``fanout`` runs they are merged into one run of the next level, so the number of runs stays logarithmic in
the number of batches. Runs are bucketed by digest: neither the anti-join nor a merge shuffles them again.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.frames import BLANKS, ascii_lower, set_aside, ship_package, shuffle_partitions
from harvestry.session import materialize, scratch_path

MIN_CHARS = 10


class LineRuns:
    """Levelled sorted runs of ``(digest, owner)``; every digest is in exactly one run."""

    def __init__(self, spark: SparkSession, buckets: int | None = None, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or shuffle_partitions(spark)
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "digest").write.bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", scratch_path(self.spark, "line-run")).saveAsTable(name))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def owners(self) -> DataFrame | None:
        """All runs together: one row for each digest seen so far."""
        runs = [self.spark.table(name) for level in self.levels for name in level]
        return reduce(DataFrame.unionAll, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Adds the lines ``(digest, owner)`` of a batch; a known digest keeps its earlier owner."""
        fresh = lines.groupBy("digest").agg(F.min("owner").alias("owner"))
        for name in [name for level in self.levels for name in level]:
            fresh = fresh.join(self.spark.table(name).select("digest"), "digest", "left_anti")
        self._write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(reduce(DataFrame.unionAll, [self.spark.table(name) for name in merged]), level + 1)
            level += 1


def _rebuilt(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """``n_lines, n_dropped, text`` of texts without the lines numbered in ``gone``."""
    kept, totals, dropped = [], [], []
    for text, numbers in zip(texts, gone):
        lines, numbers = (text.as_py() or "").split("\n"), set(numbers.as_py() or ())
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in numbers))
        totals.append(len(lines))
        dropped.append(len(numbers))
    return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                                      names=["n_lines", "n_dropped", "text"])


def drop_repeated_lines(docs: DataFrame, batches: int = 3, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every document without the lines that a document of smaller ``doc_id`` holds.

    Lines are compared without blanks at both ends and with A-Z lowered; those of fewer than ``min_chars``
    characters stay. Documents enter the index in ``batches`` of ascending ``doc_id``, as daily deliveries
    would. Returns all columns of ``docs`` with ``text`` rebuilt, plus ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line. Lines of the document that owns them stay, repeats included, and
    rows that share a ``doc_id`` count as one document. A row without ``doc_id`` keeps its lines and owns none.
    """
    spark = docs.sparkSession
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    lines = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                    F.posexplode(F.split(F.coalesce("text", F.lit("")), F.lit("\n"), -1)).alias("line_no", "line"))
        .withColumn("key", key).where((F.char_length("key") >= min_chars) & F.col("doc_id").isNotNull())
        .select("doc_id", "text_hash", "line_no", F.unhex(F.md5("key")).alias("digest")))
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    runs = LineRuns(spark)
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        runs.add(batch.select("digest", F.col("doc_id").alias("owner")))
    gone = (lines.join(runs.owners(), "digest").where(F.col("owner") < F.col("doc_id"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("gone")))
    docs, columns = set_aside(docs.drop("n_lines", "n_dropped"), "doc_id", "text")
    joined = docs.withColumn("text_hash", F.xxhash64("text")).join(gone, ["doc_id", "text_hash"], "left")
    # Only texts and line numbers go to Python. As it is not called deterministic, no text is rebuilt twice.
    ship_package(spark)
    rebuild = F.arrow_udf(_rebuilt, "n_lines long, n_dropped long, text string").asNondeterministic()
    done = joined.withColumn("rebuilt", rebuild("text", "gone")).withColumn("text", F.col("rebuilt.text"))
    return done.select(*columns, "rebuilt.n_lines", "rebuilt.n_dropped")
