"""Incremental page choice: only captures that arrived since the last run are read.

Each micro-batch reduces its captures to one candidate row per URL (its best usable
capture with html, and its smallest capture id with kind and category) and writes
them under ``candidates/batch_id=<id>`` (overwrite by batch id, so a replayed batch
leaves the same files). ``compact`` chooses per URL across all batches exactly as
the batch page scan does; since the best of per-batch bests is the overall best, the
result equals a scan over all captures, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.operators import pages as pg
from harvestry.sources import pathutil

CANDIDATES = schemas.struct(
    ("url", schemas.S), ("first", schemas.T.StructType([
        schemas.T.StructField("page_id", schemas.L), schemas.T.StructField("kind", schemas.S),
        schemas.T.StructField("category", schemas.S)])),
    ("best", schemas.T.StructType([
        schemas.T.StructField("fetched_at", schemas.TS), schemas.T.StructField("attempt", schemas.I),
        schemas.T.StructField("page_id", schemas.L)])),
    ("html", schemas.S),
)


def batch_candidates(captures: DataFrame) -> DataFrame:
    """One row per URL of a batch: smallest capture (kind, category) and best usable capture with html."""
    light = captures.select("url", "kind", "category", "page_id", "attempt", "fetched_at",
                            pg.usable(captures).alias("usable"))
    keys = light.groupBy("url").agg(
        F.min(F.struct("page_id", "kind", "category")).alias("first"),
        F.min(F.when(F.col("usable"), F.struct("fetched_at", "attempt", "page_id"))).alias("best"),
    )
    html = captures.filter(pg.usable(captures)).select(F.col("page_id").alias("_pid"), "html")
    return keys.join(html.hint("merge"), F.col("best.page_id") == F.col("_pid"), "left").drop("_pid")


def compact(spark: SparkSession, out: str) -> DataFrame:
    """Per URL across all batches: the same row the batch page scan gives."""
    cand = spark.read.schema(CANDIDATES).parquet(f"{out}/candidates")
    # The html travels with the key it belongs to, so the candidates are read and shuffled once.
    page = F.when(F.col("best").isNotNull(), F.struct("best", "html"))
    per_url = cand.groupBy("url").agg(F.min("first").alias("first"), F.min(page).alias("page"))
    return per_url.select(
        "url", F.col("first.kind").alias("kind"), F.col("first.category").alias("category"),
        F.col("page.best.page_id").alias("page_id"), F.col("page.best.attempt").alias("attempt"),
        F.col("page.best.fetched_at").alias("fetched_at"),
        F.when(F.col("url").isNotNull(), F.col("page.html")).alias("html"), F.col("page").isNotNull().alias("usable"))


def run(spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Process every capture file not yet seen under ``source_dir`` and stop (available-now trigger)."""
    stream = (spark.readStream.schema(schemas.CAPTURES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_candidates(batch).write.mode("overwrite").parquet(f"{out}/candidates/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def publish(spark: SparkSession, out: str) -> DataFrame:
    """Write the compacted result keyed by URL (a fresh snapshot) and read it back."""
    if not pathutil.exists(spark, f"{out}/candidates"):
        return spark.createDataFrame([], pg_scan_schema())
    result = compact(spark, out)
    version = len(pathutil.list_dirs(spark, f"{out}/pages"))
    path = f"{out}/pages/v={version}"
    result.sortWithinPartitions("url").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pg_scan_schema():
    return schemas.struct(("url", schemas.S), ("kind", schemas.S), ("category", schemas.S),
                          ("page_id", schemas.L), ("attempt", schemas.I), ("fetched_at", schemas.TS),
                          ("html", schemas.S), ("usable", schemas.B))
