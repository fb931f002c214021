"""Reports, logs, metadata and the published catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions import checks
from harvestry.functions import rules as rl
from harvestry.functions import text as tx
from harvestry.functions.presets import preset_name_col
from harvestry.operators import extract as ex
from harvestry.operators import pages as pg
from harvestry.plans.cleaning import PUBLISH_TYPES_SQL, rating_for_publish
from harvestry.plans.listings import find_misplaced_rows
from harvestry.session import reuse, scratch_path
from harvestry.sources import listings as ls
from harvestry.sources.tables import Tables


# ----------------------------------------------------------------- audit log

def audit_of_rows(t: Tables, rows: DataFrame) -> DataFrame:
    """Audit records for stored directory-site rows; tags come from each row's detail page."""
    site = rows.filter(tx.source_is("source", tx.DIRECTORY_SOURCE))
    pages = pg.scan_pages(t.captures, usable_only=True, urls=site.select(F.col("profile_url").alias("url")))
    tags = ex.structured_data(pages).select(F.col("url").alias("profile_url"),
                                            F.array_join("tags", ", ").alias("categories"))
    joined = rl.with_rules(site.join(tags, "profile_url", "left"), rl.rule_arrays(t.screen_rules))
    return joined.select("category", "state", "city", F.col("business_name").alias("name"),
                         F.when(F.col("categories") != "", F.col("categories")).alias("categories"),
                         "profile_url", rl.suspicious("categories").alias("suspicious"))


def audit_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """One audit record per stored directory-site business, flagged when its tags are grey-zone."""
    t = Tables(spark, folder)
    return audit_of_rows(t, t.prior_directory)


# ------------------------------------------------------------------ metadata

def upsert_metadata(spark: SparkSession, folder: str, category: str = "cycling_outdoors",
                    source: str = tx.MARKETPLACE_SOURCE, run_date: dt.date | None = None) -> DataFrame:
    """Metadata with one category's date, source and row count replaced; the others kept."""
    t = Tables(spark, folder)
    run_date = run_date or dt.date.today()
    count = t.prior_marketplace.filter(F.col("category") == category).count()
    new = spark.createDataFrame([(category, run_date, source, int(count))], schemas.RUN_METADATA)
    table = ls.upsert_keyed(t.run_metadata, new, ["category"])
    path = scratch_path(spark, "metadata")
    ls.write_snapshot(table, path)
    return ls.read_log(spark, path, schemas.RUN_METADATA)


# ------------------------------------------------------------------- reports

def overview(categories: DataFrame, directory: DataFrame, marketplace: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every row of ``categories`` with the row counts of both tables and what the metadata says of it."""
    d = directory.groupBy("category").agg(F.count(F.lit(1)).alias("directory_rows"))
    m = marketplace.groupBy("category").agg(F.count(F.lit(1)).alias("marketplace_rows"))
    meta = metadata.select(
        "category", "date_extracted",
        F.transform(F.split("source", ","), lambda s: tx.strip_ws(s)).alias("_src"),
        F.lit(True).alias("_has_meta"))
    out = categories.join(d, "category", "left").join(m, "category", "left").join(meta, "category", "left")
    d_rows = F.coalesce("directory_rows", F.lit(0)).cast("long")
    m_rows = F.coalesce("marketplace_rows", F.lit(0)).cast("long")
    first = F.try_element_at("_src", F.lit(1))
    second = F.try_element_at("_src", F.lit(2))
    return out.select(
        "category", "category_ord",
        F.when((d_rows > 0) | (m_rows > 0), F.lit("Done")).otherwise(F.lit("Pending")).alias("status"),
        d_rows.alias("directory_rows"), m_rows.alias("marketplace_rows"), "date_extracted",
        F.coalesce(second, first).alias("directory_source"),
        first.alias("marketplace_source"),
    )


def category_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared category in order with row counts, date, sources and Done or Pending."""
    return stored_overview(Tables(spark, folder))


def stored_overview(t: Tables) -> DataFrame:
    return overview(t.categories, t.prior_directory, t.prior_marketplace, t.run_metadata)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: rows, states, cities, sellers, sellers without a shop page, flags and misplaced rows."""
    t = Tables(spark, folder)
    d, m = t.prior_directory, t.prior_marketplace
    places = d.select("category", "state", "city").unionByName(m.select("category", "state", "city"))
    geo = places.groupBy("category").agg(
        F.count_distinct("state").alias("states"),
        F.count_distinct(F.struct("state", "city")).alias("cities"))
    market = m.groupBy("category").agg(F.count(F.lit(1)).alias("market_rows"))
    sellers = m.select("category", tx.strip_ws("store_name").alias("shop")).filter(
        F.col("shop").isNotNull() & (F.col("shop") != "")).distinct()
    shop_pages = pg.choose_captures(t.captures).filter("usable").select(F.col("url").alias("_url"))
    seller_stats = sellers.join(shop_pages, F.concat(F.lit(tx.SHOP_URL_PREFIX), sellers["shop"]) == shop_pages["_url"],
                                "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("sellers"), F.count_if(F.col("_url").isNull()).alias("failed_shops"))
    incomplete = d.select("category", F.size(checks.missing_fields(preset_name_col(F.col("category"), "repair"))).alias("n"))
    directory = incomplete.groupBy("category").agg(F.count(F.lit(1)).alias("directory_rows"),
                                                   F.count_if(F.col("n") > 0).alias("incomplete"))
    suspicious = audit_of_rows(t, d).groupBy("category").agg(F.count_if("suspicious").alias("suspicious"))
    misplaced = find_misplaced_rows(t).groupBy("category").agg(F.count(F.lit(1)).alias("misplaced"))
    cats = d.select("category").unionByName(m.select("category")).distinct()
    out = cats
    for part in (market, directory, geo, seller_stats, suspicious, misplaced):
        out = out.join(part, "category", "left")
    counts = ["market_rows", "directory_rows", "states", "cities", "sellers", "failed_shops", "suspicious",
              "incomplete", "misplaced"]
    return out.select("category", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def published_rows(t: Tables) -> DataFrame:
    titles = t.categories.select("category", tx.category_title("name").alias("title"))
    d = t.prior_directory.select(F.lit("directory").alias("dataset"), "category", "row_ord",
                                 F.lit(None).cast("decimal(18,2)").alias("price"),
                                 F.lit(None).cast("string").alias("price_raw"), "star_rating")
    m = t.prior_marketplace.select(F.lit("marketplace").alias("dataset"), "category", "row_ord",
                                   tx.normalize_price("price").alias("price"), F.col("price").alias("price_raw"),
                                   "star_rating")
    value, text = rating_for_publish("star_rating")
    rows = d.unionByName(m).join(titles, "category")
    return rows.select("dataset", "category", "title", "row_ord", "price", "price_raw",
                       value.alias("star_rating"), text.alias("rating_text"))


def publish_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Typed directory and marketplace rows of declared categories, written per category, plus the overview."""
    t = Tables(spark, folder)
    out = scratch_path(spark, "publish")
    rows = published_rows(t).checkpoint(eager=True)
    for dataset in ("directory", "marketplace"):
        ls.write_partitioned(rows.filter(F.col("dataset") == dataset), f"{out}/{dataset}", sort_by=["row_ord"])
    stored_overview(t).write.mode("overwrite").parquet(f"{out}/category_overview")
    parts = []
    for dataset in ("directory", "marketplace"):
        back = spark.read.schema(rows.schema).parquet(f"{out}/{dataset}")
        parts.append(back.select("dataset", "category", "title", "row_ord", "price", "price_raw",
                                 "star_rating", "rating_text"))
    return parts[0].unionByName(parts[1])


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses to review by hand: suspicious selected ones and complete ones rejected on tags."""
    from harvestry.plans.directory import audit_records, crawl_presets, rejected_records, select_directory

    t = Tables(spark, folder)
    flagged = reuse(select_directory(t, crawl_presets(t)))
    rules = rl.rule_arrays(t.screen_rules)
    audit = audit_records(flagged, rules).filter("suspicious").select(
        "category", "state", "city", "name", "profile_url", "categories",
        F.lit("suspicious").alias("queue"), F.lit(None).cast("string").alias("reason"))
    rejected = rejected_records(flagged).select(
        "category", "state", "city", "name", "profile_url", "categories",
        F.lit("rejected").alias("queue"), F.col("reject_reason").alias("reason"))
    return audit.unionByName(rejected)


# Reference SQL (DuckDB, tables registered as views under their names).
CATEGORY_OVERVIEW_SQL = r"""
WITH d AS (SELECT category, count(*) AS n FROM prior_directory GROUP BY 1),
     m AS (SELECT category, count(*) AS n FROM prior_marketplace GROUP BY 1),
     meta AS (SELECT category, date_extracted,
                     list_transform(string_split(source, ','), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS src
              FROM run_metadata)
SELECT c.category, c.category_ord,
       CASE WHEN coalesce(d.n, 0) > 0 OR coalesce(m.n, 0) > 0 THEN 'Done' ELSE 'Pending' END AS status,
       coalesce(d.n, 0)::BIGINT AS directory_rows, coalesce(m.n, 0)::BIGINT AS marketplace_rows,
       meta.date_extracted,
       coalesce(meta.src[2], meta.src[1]) AS directory_source,
       meta.src[1] AS marketplace_source
FROM categories c LEFT JOIN d USING (category) LEFT JOIN m USING (category) LEFT JOIN meta USING (category)
"""

# Metadata with one category's date, source and marketplace row count replaced.
UPSERTED_METADATA_SQL = r"""
SELECT category, date_extracted, source, row_count FROM run_metadata WHERE category <> 'cycling_outdoors'
UNION ALL
SELECT 'cycling_outdoors', current_date, 'market.example',
       (SELECT count(*) FROM prior_marketplace WHERE category = 'cycling_outdoors')
"""

# Typed rows of every declared category with its dataset title.
PUBLISHED_ROWS_SQL = r"""
WITH typed AS (""" + PUBLISH_TYPES_SQL + r"""),
labels AS (SELECT category, substr(replace(name, '/', '-'), 1, 31) AS title FROM categories),
src AS (SELECT 'directory' AS dataset, row_ord, category, NULL::VARCHAR AS price_raw FROM prior_directory
        UNION ALL SELECT 'marketplace', row_ord, category, price FROM prior_marketplace)
SELECT s.dataset, s.category, l.title, s.row_ord, t.price, s.price_raw, t.star_rating, t.rating_text
FROM src s JOIN labels l USING (category) JOIN typed t USING (dataset, row_ord)
"""
