"""Cleaning reports over the stored listings: one output row per stored row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions import text as tx
from harvestry.sources.tables import Tables


def _both(spark: SparkSession, folder: str, directory_cols: dict, market_cols: dict) -> DataFrame:
    t = Tables(spark, folder)
    d = t.prior_directory.select(F.lit("directory").alias("dataset"), "row_ord",
                                 *[c.alias(n) for n, c in directory_cols.items()])
    m = t.prior_marketplace.select(F.lit("marketplace").alias("dataset"), "row_ord",
                                   *[c.alias(n) for n, c in market_cols.items()])
    return d.unionByName(m)


def normalize_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Profile and product links normalized: query cut, relative links made absolute, scheme added."""
    rows = _both(spark, folder, {"url": F.col("profile_url")}, {"url": F.col("product_url")})
    return rows.select("dataset", "row_ord", "url", tx.normalize_url("url").alias("norm"))


def normalize_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rating text parsed and rounded to 2 places; text that is not a number gives NULL."""
    rows = _both(spark, folder, {"raw": F.col("star_rating")}, {"raw": F.col("star_rating")})
    return rows.select("dataset", "row_ord", "raw", tx.normalize_rating("raw").alias("rating"))


def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Marketplace price text as decimal(18,2), with the stored text kept beside it."""
    m = Tables(spark, folder).prior_marketplace
    return m.select("row_ord", F.col("price").alias("price_raw"), tx.normalize_price("price").alias("price"))


def normalize_images(spark: SparkSession, folder: str) -> DataFrame:
    """Full-size image URLs for directory and marketplace rows; placeholders become NULL."""
    rows = _both(spark, folder, {"raw": F.col("business_image_url")}, {"raw": F.col("product_photo_url")})
    return rows.select("dataset", "row_ord", "raw", tx.normalize_image("raw").alias("url"))


def clean_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Directory addresses without opening-hours text; blank results become "city, state"."""
    d = Tables(spark, folder).prior_directory
    return d.select("row_ord", "address", tx.clean_address("address").alias("cleaned"))


def label_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Partition slug and dataset title (at most 31 characters) of every declared category."""
    c = Tables(spark, folder).categories
    slug = tx.category_slug("name")
    return c.select("category", slug.alias("slug"), tx.category_title("name").alias("title"),
                    (slug == F.col("category")).alias("matches"))


def rating_for_publish(c) -> tuple:
    """(double, text) of a published rating: parsed but not rounded; N/A when unparseable."""
    value = tx.parse_number(c)
    text = F.coalesce(value.cast("string"), F.lit("N/A"))
    return value, text


def type_for_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Published typing of both tables: price parsed (marketplace only), rating parsed with N/A text."""
    rows = _both(
        spark, folder,
        {"price": F.lit(None).cast("decimal(18,2)"), "rating_raw": F.col("star_rating")},
        {"price": tx.normalize_price("price"), "rating_raw": F.col("star_rating")},
    )
    value, text = rating_for_publish("rating_raw")
    return rows.select("dataset", "row_ord", "price", value.alias("star_rating"), text.alias("rating_text"))


def profile_column_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Per marketplace column: the longest text (header included) and a display width in 12..50."""
    m = Tables(spark, folder).prior_marketplace
    columns = [c for c in m.columns if c != "row_ord"]
    aggs = []
    for c in columns:
        v = F.col(c).cast("string")
        aggs.append(F.max(F.when(v.isNotNull() & (v != ""), F.length(v))).alias(c))
    longest = m.agg(*aggs)
    pairs = F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))])
    long = longest.select(pairs.alias("column_name", "value_len"))
    max_len = F.greatest(F.length("column_name"), F.coalesce("value_len", F.lit(0))).cast("long")
    return long.select(
        "column_name",
        max_len.alias("max_len"),
        F.least(F.greatest(max_len + 2, F.lit(12)), F.lit(50)).cast("long").alias("width"),
    )


# Reference SQL (DuckDB, tables registered as views under their names): the same
# results stated declaratively, used by the tests to check the jobs above.
NORMALIZED_PRICES_SQL = r"""
SELECT row_ord, price AS price_raw,
       CASE WHEN regexp_matches(s, '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(s AS DECIMAL(18,2)) END AS price
FROM (SELECT row_ord, price,
             regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS s
      FROM prior_marketplace)
"""

CATEGORY_LABELS_SQL = r"""
SELECT category,
       replace(replace(replace(lower(name), ' / ', '_'), ' & ', '_'), ' ', '_') AS slug,
       substr(replace(name, '/', '-'), 1, 31) AS title,
       replace(replace(replace(lower(name), ' / ', '_'), ' & ', '_'), ' ', '_') = category AS matches
FROM categories
"""

COLUMN_LENGTHS_SQL = r"""
WITH cells AS (
  UNPIVOT (SELECT category, state, city, store_name, item_description, price, star_rating,
                  product_url, product_photo_url FROM prior_marketplace)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), longest AS (
  SELECT column_name, max(CASE WHEN v <> '' THEN length(v) END) AS value_len FROM cells GROUP BY column_name
)
SELECT column_name,
       greatest(length(column_name), coalesce(value_len, 0))::BIGINT AS max_len,
       least(greatest(greatest(length(column_name), coalesce(value_len, 0)) + 2, 12), 50)::BIGINT AS width
FROM longest
"""

# Stored listing and profile links, normalized.
NORMALIZED_URLS_SQL = r"""
WITH u AS (
  SELECT 'directory' AS dataset, row_ord, profile_url AS url FROM prior_directory
  UNION ALL
  SELECT 'marketplace', row_ord, product_url FROM prior_marketplace),
cut AS (SELECT *, split_part(url, '?', 1) AS c FROM u),
abs AS (SELECT *, CASE WHEN starts_with(c, '/') THEN 'https://finder.example' || c ELSE c END AS a FROM cut)
SELECT dataset, row_ord, url,
       CASE WHEN url IS NULL OR regexp_matches(url, '^\s*$') THEN NULL
            WHEN contains(a, '://') THEN a ELSE 'https://' || a END AS norm
FROM abs
"""

# Addresses without opening-hours text; blank ones become city and state.
CLEANED_ADDRESSES_SQL = r"""
WITH s AS (
  SELECT row_ord, address, city, state,
         trim(regexp_replace(address, '^\s*(?i:open until|closed now).*?\d[\d:.]*\s*(?i:[ap]m)\b\s*', '')) AS c
  FROM prior_directory)
SELECT row_ord, address,
       CASE WHEN c IS NULL OR c = '' THEN coalesce(city, '') || ', ' || coalesce(state, '') ELSE c END AS cleaned
FROM s
"""

# Rating text parsed and rounded to 2 places on the binary value.
ROUNDED_RATINGS_SQL = r"""
WITH r AS (
  SELECT 'directory' AS dataset, row_ord, star_rating AS raw FROM prior_directory
  UNION ALL
  SELECT 'marketplace', row_ord, star_rating FROM prior_marketplace)
SELECT dataset, row_ord, raw,
       CASE WHEN regexp_matches(trim(raw), '^[+-]?(\d+(\.\d*)?|\.\d+)$')
            THEN printf('%.2f', trim(raw)::DOUBLE)::DOUBLE END AS rating
FROM r
"""

# Full-size image URLs with placeholders blanked.
FULL_SIZE_IMAGES_SQL = r"""
WITH r AS (
  SELECT 'directory' AS dataset, row_ord, business_image_url AS raw FROM prior_directory
  UNION ALL
  SELECT 'marketplace', row_ord, product_photo_url FROM prior_marketplace),
s AS (SELECT *, replace(replace(trim(raw), 'il_340x270', 'il_fullxfull'), 'il_75x75', 'il_fullxfull') AS t FROM r),
u AS (SELECT *, CASE WHEN contains(t, ',')
                     THEN regexp_split_to_array(trim(string_split(t, ',')[-1]), '\s+')[1] ELSE t END AS v FROM s)
SELECT dataset, row_ord, raw,
       CASE WHEN v IS NULL OR trim(v) = '' OR trim(v) = 'N/A' OR length(v) < 5 OR contains(v, 'default_avatar')
            THEN NULL ELSE v END AS url
FROM u
"""

# Published price and rating columns typed by name.
PUBLISH_TYPES_SQL = r"""
WITH r AS (
  SELECT 'directory' AS dataset, row_ord, NULL::VARCHAR AS price, star_rating FROM prior_directory
  UNION ALL
  SELECT 'marketplace', row_ord, price, star_rating FROM prior_marketplace),
p AS (SELECT *, regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS s,
             CASE WHEN regexp_matches(trim(star_rating), '^[+-]?(\d+(\.\d*)?|\.\d+)$')
                  THEN trim(star_rating)::DOUBLE END AS rating FROM r)
SELECT dataset, row_ord,
       CASE WHEN regexp_matches(s, '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(s AS DECIMAL(18,2)) END AS price,
       rating AS star_rating,
       CASE WHEN rating IS NULL THEN 'N/A' ELSE rating::VARCHAR END AS rating_text
FROM p
"""
