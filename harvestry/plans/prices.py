"""How prices of marketplace products have changed over all stored crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions import text as tx
from harvestry.operators import extract as ex
from harvestry.operators import pages as pg
from harvestry.operators.runs import number_runs
from harvestry.sources.tables import Tables


def price_sightings(captures: DataFrame) -> DataFrame:
    """``product_url, fetched_at, page_id, price``: the first priced card of a product on each usable category page.

    Every stored capture counts, not just one for each URL.
    """
    pages = captures.filter((F.col("kind") == "category") & pg.usable(captures)).select("url", "html", "page_id", "fetched_at")
    pages = pages.repartition(pg.parse_partitions(captures.sparkSession), "page_id")
    cards = ex.product_cards(pages, carry=("page_id", "fetched_at"))
    priced = cards.withColumn("price", tx.normalize_price("price")).filter("price is not null and product_url is not null")
    first = F.min(F.struct("pos", "price"))
    return priced.groupBy("product_url", "fetched_at", "page_id").agg(first.alias("card")).select(
        "product_url", "fetched_at", "page_id", "card.price")


def price_periods(sightings: DataFrame) -> DataFrame:
    """One row for each period during which a product kept its price."""
    runs = number_runs(sightings, ["product_url"], ["fetched_at", "page_id"], "price")
    periods = runs.groupBy("product_url", F.col("run").alias("period"), "price").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("sightings"), F.max(F.col("price") - F.col("before")).cast("decimal(18,2)").alias("change"))
    return periods.select("product_url", "period", "price", "first_seen", "last_seen", "sightings", "change")


def track_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Price periods of every product seen on a stored category page."""
    return price_periods(price_sightings(Tables(spark, folder).captures))
