"""Quota top-up: each batch adds only the directory rows a city still needs.

Rows arrive in row order. A row is accepted when its city (a geo city, matched
exactly) has fewer than three accepted rows before it and no earlier row of the
category was accepted with the same profile URL. Within a batch that rule is the
ordered allocation fixpoint with each row as its own picker; earlier batches'
acceptances enter as fixed claims and reduce each city's remaining quota. Each
batch writes ``accepted/batch_id=<id>`` by overwrite and reads only smaller batch
ids, so a replayed batch makes the same decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions import text as tx
from harvestry.operators.allocation import allocate_unique
from harvestry.operators.ordinal import rank_within
from harvestry.sources import pathutil

QUOTA = 3
ACCEPTED = schemas.struct(("category", schemas.S), ("state", schemas.S), ("city", schemas.S),
                          ("row_ord", schemas.L), ("profile_url", schemas.S))


def earlier_accepted(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    path = f"{out}/accepted"
    if not pathutil.exists(spark, path):
        return spark.createDataFrame([], ACCEPTED)
    done = [d for d in pathutil.list_dirs(spark, path) if d.startswith("batch_id=")
            and int(d.split("=", 1)[1]) < batch_id]
    if not done:
        return spark.createDataFrame([], ACCEPTED)
    return spark.read.schema(ACCEPTED).parquet(*[f"{path}/{d}" for d in done])


def decide(batch: DataFrame, geo: DataFrame, accepted: DataFrame, quota: int = QUOTA) -> DataFrame:
    """Rows of one batch accepted under the quota and URL rules, given earlier acceptances."""
    rows = batch.filter(tx.source_is("source", tx.DIRECTORY_SOURCE)).join(
        geo.select("state", "city").distinct(), ["state", "city"], "left_semi").select(
        "category", "state", "city", "row_ord", "profile_url")
    held = accepted.groupBy("category", "state", "city").agg(F.count(F.lit(1)).alias("_held"))
    staged = rows.join(held, ["category", "state", "city"], "left").withColumn(
        "_left", F.greatest(F.lit(quota) - F.coalesce("_held", F.lit(0)), F.lit(0))).drop("_held")
    claims = accepted.filter(F.col("profile_url").isNotNull()).select(
        "category", "profile_url", F.lit(-1).cast("long").alias("_owner"))

    def select(available: DataFrame) -> DataFrame:
        ranked = rank_within(available, ["category", "state", "city"], ["row_ord"], "_rank")
        return ranked.filter(F.col("_rank") < F.col("_left")).drop("_rank")

    picked = allocate_unique(staged, ["category"], "row_ord", "profile_url", select, fixed_owners=claims)
    return picked.select("category", "state", "city", "row_ord", "profile_url")


def run(spark: SparkSession, source_dir: str, geo: DataFrame, out: str, checkpoint: str,
        max_files_per_trigger: int = 1) -> None:
    stream = (spark.readStream.schema(schemas.PRIOR_DIRECTORY)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        accepted = decide(batch, geo, earlier_accepted(spark, out, batch_id))
        accepted.write.mode("overwrite").parquet(f"{out}/accepted/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out}/accepted"
    if not pathutil.exists(spark, path):
        return spark.createDataFrame([], ACCEPTED)
    return spark.read.schema(ACCEPTED).parquet(path).select(*ACCEPTED.fieldNames())
