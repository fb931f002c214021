"""Positions within large groups without funnelling a group into one task.

``row_number()`` over ``Window.partitionBy(category)`` sends a whole category to a
single task; with a handful of categories that is a third of the data per task.
``sequence_within`` instead range-partitions by (keys, order), numbers rows inside
each range partition, and adds the number of earlier rows of the same key held by
earlier partitions. Only a small (key, partition) count table is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.session import materialize


def sequence_within(df: DataFrame, keys: list[str], order: list, name: str = "ord",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within ``keys`` by ``order``.

    ``order`` must make rows unique within a key for a deterministic result.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Written once: two branches read these rows, and a second shuffle would sample other boundaries.
    ranged = materialize(df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols).withColumn(
        "_part", F.spark_partition_id()
    ))
    local_w = Window.partitionBy(*keys, "_part").orderBy(*order_cols)
    numbered = ranged.withColumn("_local", F.row_number().over(local_w) - 1)
    counts = numbered.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    offset_w = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(offset_w), F.lit(0))).drop("_n")
    joined = numbered.join(offsets, [*keys, "_part"], "left")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset"
    )


def rank_within(df: DataFrame, keys: list[str], order: list, name: str, limit: int | None = None) -> DataFrame:
    """0-based ``row_number`` within small groups (cities), optionally keeping the first ``limit``.

    With a literal ``limit`` Spark inserts a per-partition group limit before the
    shuffle, so a hot city sends at most ``limit`` rows per map task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    out = df.withColumn("_rn", F.row_number().over(w))
    if limit is not None:
        out = out.filter(F.col("_rn") <= F.lit(limit))
    return out.withColumn(name, (F.col("_rn") - 1).cast("int")).drop("_rn")



def spread_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over every core before a per-group Python step.

    Adaptive execution merges shuffle partitions by bytes, which puts a few MB of
    small groups into one task; a Python fold costs CPU per group, not per byte.
    An explicit partition count is kept as is, and a ``groupBy`` on the same keys
    reuses this partitioning, so this adds no shuffle.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *[F.col(k) for k in keys])


def for_each(df: DataFrame, column: str, values) -> DataFrame:
    """Repeat each row once per value of a short list of run settings (categories, stages).

    Work grids are cities x run settings; the list comes from a small dimension or the
    caller, so the rows grow with the crawl plan, never with captured data.
    """
    values = list(values)
    if not values:
        return df.limit(0).withColumn(column, F.lit(None).cast("string"))
    return df.withColumn(column, F.explode(F.array(*[F.lit(v) for v in values])))


def distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of one column of a small dimension table, sorted."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)
