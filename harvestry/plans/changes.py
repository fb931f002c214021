"""What a fresh run changes against the stored catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions import text as tx
from harvestry.plans.refresh import run_refresh
from harvestry.session import scratch_path
from harvestry.sources import listings as ls
from harvestry.sources.tables import Tables


def plain(value) -> Column:
    """Trimmed text; blank text and N/A count as missing."""
    return F.when(~tx.is_missing(value), tx.strip_ws(value))


def product_facts(rows: DataFrame, order: str) -> DataFrame:
    """``category, url, place`` and the compared columns of products, from stored text or typed columns."""
    text = lambda name: F.col(name).cast("string")
    return rows.select("category", F.col("product_url").alias("url"), F.col(order).alias("place"), plain("item_description").alias("item_description"),
                       tx.normalize_price(text("price")).alias("price"), tx.normalize_rating(text("star_rating")).alias("star_rating"))


def business_facts(rows: DataFrame, order: str) -> DataFrame:
    """As ``product_facts``, for businesses."""
    return rows.select("category", F.col("profile_url").alias("url"), F.col(order).alias("place"), plain("business_name").alias("business_name"),
                       plain(tx.clean_address("address")).alias("address"), plain("phone").alias("phone"), plain("website").alias("website"),
                       tx.normalize_rating(F.col("star_rating").cast("string")).alias("star_rating"))


def compare(dataset: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """``dataset, category, url, status, changes, old_price, new_price`` for each URL (without its query) of either side.

    Both sides come from one of the functions above. The first row of a repeated URL counts, rows without a URL
    don't, and categories without any new row are left out.
    """
    fields = [name for name in new.columns if name not in ("category", "url", "place")]

    def by_url(rows, side):
        keyed = rows.withColumn("url", tx.cut_query(tx.strip_ws("url"))).filter(~tx.is_missing("url"))
        return keyed.groupBy("category", "url").agg(F.min_by(F.struct(*fields), "place").alias(side))

    before = old.join(new.select("category").distinct(), "category", "left_semi")
    both = by_url(before, "old").join(by_url(new, "new"), ["category", "url"], "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name)) for name in fields]))
    paired = F.col("old").isNotNull() & F.col("new").isNotNull()
    changes = F.when(paired, differing).otherwise(F.array().cast("array<string>"))
    status = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size("changes") > 0, "changed").otherwise("same"))
    price = lambda side: (F.col(f"{side}.price") if "price" in fields else F.lit(None)).cast(schemas.PRICE).alias(f"{side}_price")
    return both.withColumn("changes", changes).select(
        F.lit(dataset).alias("dataset"), "category", "url", status.alias("status"), "changes", price("old"), price("new"))


def report_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs a full refresh into a fresh folder and compares its tables with the stored ones."""
    t, out = Tables(spark, folder), scratch_path(spark, "refresh")
    run_refresh(spark, folder, out)
    products = ls.read_all(spark, f"{out}/marketplace", schemas.MARKETPLACE)
    businesses = ls.read_all(spark, f"{out}/merged", schemas.DIRECTORY)
    return compare("marketplace", product_facts(t.prior_marketplace, "row_ord"), product_facts(products, "ord")).unionByName(
        compare("directory", business_facts(t.prior_directory, "row_ord"), business_facts(businesses, "ord")))
