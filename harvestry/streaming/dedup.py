"""Each product URL once per category, across batches and restarts.

Seen (category, product_url) keys live in the streaming state store, checkpointed
with the query; the file sink commits each batch exactly once, so a restart never
emits a key twice. The state grows with the number of distinct keys, as the seen
set of a crawl does. Which row of a key is kept depends on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas


def run(spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    stream = (spark.readStream.schema(schemas.PRIOR_MARKETPLACE)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    unique = stream.filter(F.col("product_url").isNotNull()).dropDuplicates(["category", "product_url"]).select(
        "category", "product_url", "row_ord")
    query = (unique.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(schemas.struct(("category", schemas.S), ("product_url", schemas.S),
                                            ("row_ord", schemas.L))).parquet(out)
