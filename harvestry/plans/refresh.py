"""A full run: from stored captures to a published catalog that owes nothing to earlier runs.

The marketplace, its sellers and the directory site's businesses are built one after the other, the latter two
merged into one directory per category, and both datasets published with an overview. The cities of each job are
committed five at a time, so a stopped run that is started again with the same folders goes on where it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions import text as tx
from harvestry.operators import pages as pg
from harvestry.operators.ordinal import sequence_within
from harvestry.plans.jobs import run_directory_job, run_marketplace_job, run_seller_job
from harvestry.plans.repair import merged_directory
from harvestry.plans.reports import overview
from harvestry.session import reuse, scratch_path
from harvestry.sources import listings as ls
from harvestry.sources.tables import Tables

PUBLISHED = schemas.struct(
    ("dataset", schemas.S), ("category", schemas.S), ("state", schemas.S), ("city", schemas.S), ("name", schemas.S),
    ("url", schemas.S), ("source", schemas.S), ("price", schemas.PRICE), ("star_rating", schemas.D))


def merge_fresh(sellers: DataFrame, businesses: DataFrame) -> DataFrame:
    """One directory per category, sellers first. Where the category's preset dedups, a shop keeps its first city."""
    parts = sellers.withColumn("part", F.lit(0)).unionByName(businesses.withColumn("part", F.lit(1)))
    numbered = sequence_within(parts, [], ["part", "category", "ord"], "row_ord")
    return merged_directory(numbered.withColumn("star_rating", F.col("star_rating").cast("string")))


def publishable(directory: DataFrame, marketplace: DataFrame) -> DataFrame:
    """Both datasets in the columns that are published."""
    products = marketplace.select(
        F.lit("marketplace").alias("dataset"), "category", "state", "city", F.col("store_name").alias("name"),
        F.col("product_url").alias("url"), F.lit(tx.MARKETPLACE_SOURCE).alias("source"), "price", "star_rating")
    businesses = directory.select(
        F.lit("directory").alias("dataset"), "category", "state", "city", F.col("business_name").alias("name"),
        F.col("profile_url").alias("url"), "source", F.lit(None).cast(schemas.PRICE).alias("price"), "star_rating")
    return products.unionByName(businesses)


def run_refresh(spark: SparkSession, folder: str, out: str, run_date: dt.date | None = None) -> DataFrame:
    """The whole run into ``out``; returns the published rows as written.

    Besides the tables of the single jobs, ``out`` gets ``merged/`` (the directory of both sources per category),
    ``published/directory`` and ``published/marketplace`` (declared categories only) and ``category_overview``.
    """
    t = Tables(spark, folder)
    choice = reuse(pg.choose_captures(t.captures))
    marketplace = run_marketplace_job(spark, folder, out, run_date=run_date, choice=choice)
    sellers = run_seller_job(spark, folder, out, market=marketplace.withColumnRenamed("ord", "row_ord"), choice=choice)
    businesses = run_directory_job(spark, folder, out, run_date=run_date, choice=choice)

    merged = reuse(merge_fresh(sellers, businesses))
    ls.write_partitioned(merged, f"{out}/merged", sort_by=["ord"])
    rows = reuse(publishable(merged, marketplace).join(t.categories.select("category"), "category", "left_semi").select(*PUBLISHED.fieldNames()))
    for dataset in ("directory", "marketplace"):
        ls.write_partitioned(rows.filter(F.col("dataset") == dataset), f"{out}/published/{dataset}")
    metadata = ls.read_log(spark, f"{out}/metadata", schemas.RUN_METADATA)
    ls.write_snapshot(overview(t.categories, merged, marketplace, metadata), f"{out}/category_overview")
    written = [spark.read.schema(PUBLISHED).parquet(f"{out}/published/{dataset}") for dataset in ("directory", "marketplace")]
    return written[0].unionByName(written[1]).select(*PUBLISHED.fieldNames())


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """A full run into a fresh output folder."""
    return run_refresh(spark, folder, scratch_path(spark, "refresh"))
