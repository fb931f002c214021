"""Runs of equal values in long ordered histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.session import materialize


def number_runs(rows: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Adds ``run`` (the 0-based number of each row's run) and ``before`` (the value of the run before it).

    A run is a longest stretch of equal values within ``keys`` by ``order``, which must be unique; ``value`` must not be
    null. Rows are dealt by key and order, so a long history is spread over many tasks; only the first and last
    value of each of its parts are brought together.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, as a second shuffle would draw other boundaries.
    dealt = materialize(rows.repartitionByRange(parts, *keys, *order).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order)
    dealt = dealt.withColumn("_last", F.lag(value).over(inside))
    place, changed = F.struct(*order), F.coalesce(F.col("_last") != F.col(value), F.lit(False))
    edges = dealt.groupBy(*keys, "_part").agg(
        F.min_by(value, place).alias("_opens"), F.max_by(value, place).alias("_closes"), F.count_if(changed).alias("_changes"))
    along = Window.partitionBy(*keys).orderBy("_part")
    edges = edges.withColumn("_earlier", F.lag("_closes").over(along))
    edges = edges.withColumn("_new", F.coalesce(F.col("_earlier") != F.col("_opens"), F.lit(False)).cast("long"))
    edges = edges.withColumn("_offset", F.sum(F.col("_changes") + F.col("_new")).over(along) - F.col("_changes"))
    known = F.coalesce("_last", "_earlier")
    joined = dealt.join(edges.select(*keys, "_part", "_earlier", "_offset"), [*keys, "_part"])
    run: Column = F.col("_offset") + F.sum(changed.cast("long")).over(inside)
    before = F.when(known != F.col(value), known)
    return joined.withColumns({"run": run, "before": before}).drop("_part", "_last", "_earlier", "_offset")
