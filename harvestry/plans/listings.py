"""Jobs over the stored directory and marketplace rows of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestry.functions import checks
from harvestry.functions import rules as rl
from harvestry.functions import text as tx
from harvestry.functions.presets import preset_name_col
from harvestry.operators import merge as mg
from harvestry.operators.allocation import allocate_unique as allocate
from harvestry.operators.ordinal import distinct_values, for_each, rank_within, sequence_within
from harvestry.sources.tables import Tables

QUOTA = 3


def _directory_site_rows(t: Tables) -> DataFrame:
    d = t.prior_directory
    return d.filter(tx.source_is("source", tx.DIRECTORY_SOURCE))


# ---------------------------------------------------------------- rule checks

def filter_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names rejected for a blocked keyword anywhere or a blocked suffix at the end."""
    t = Tables(spark, folder)
    rows = rl.with_rules(t.prior_directory, rl.rule_arrays(t.screen_rules))
    preset = preset_name_col(F.col("category"), "repair")
    rejected, reason = rl.name_verdict("business_name", preset.isin("strict", "hinted"))
    return rows.select("row_ord", rejected.alias("rejected"), reason.alias("reason"))


def resolve_untagged(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every stored business as if its detail page had no tags."""
    t = Tables(spark, folder)
    rows = rl.with_rules(t.prior_directory, rl.rule_arrays(t.screen_rules))
    preset = preset_name_col(F.col("category"), "repair")
    return rows.select("row_ord", rl.untagged_verdict("business_name", preset).alias("accepted"))


def verify_city(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored address names its row's city (or that city's alias)."""
    t = Tables(spark, folder)
    rows = checks.with_alias(t.prior_directory, checks.city_aliases(t.city_exceptions))
    return rows.select("row_ord", checks.city_passes("address", "city", F.col("address_alias")).alias("passes"))


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Required fields each stored row lacks under its category's preset."""
    d = Tables(spark, folder).prior_directory
    missing = checks.missing_fields(preset_name_col(F.col("category"), "repair"))
    return d.select("row_ord", missing.alias("missing")).withColumn("complete", F.size("missing") == 0)


def find_misplaced_rows(t: Tables) -> DataFrame:
    rows = checks.with_alias(_directory_site_rows(t), checks.city_aliases(t.city_exceptions))
    bad = rows.filter(~tx.is_blank("address") & ~checks.city_passes("address", "city", F.col("address_alias")))
    return rank_within(bad, ["category", "state", "city"], ["row_ord"], "slot")


def find_misplaced(spark: SparkSession, folder: str) -> DataFrame:
    """Directory-site rows whose address fails the city check, numbered per city."""
    bad = find_misplaced_rows(Tables(spark, folder))
    return bad.select("category", "state", "city", "slot", "row_ord", "address")


# ----------------------------------------------------------- output shaping

def directory_rows(rows: DataFrame) -> DataFrame:
    """Businesses to the directory columns: cleaned address, N/A phone/website, rating, image."""
    return rows.select(
        "category", "state", "city", "business_name",
        tx.clean_address("address").alias("address"),
        tx.na_if_missing("phone").alias("phone"),
        tx.normalize_rating("star_rating").alias("star_rating"),
        tx.na_if_missing("website").alias("website"),
        "profile_url",
        tx.normalize_image("business_image_url").alias("business_image_url"),
        F.lit(tx.DIRECTORY_SOURCE).alias("source"),
        "row_ord",
    )


def to_directory_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Directory-site rows rewritten as published directory rows, numbered per category."""
    rows = directory_rows(_directory_site_rows(Tables(spark, folder)))
    out = sequence_within(rows, ["category"], ["row_ord"], "ord")
    return out.select("category", "ord", "state", "city", "business_name", "address", "phone",
                      "star_rating", "website", "profile_url", "business_image_url", "source")


def to_marketplace_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored marketplace rows as published rows: typed price and rating, blanks as NULL."""
    m = Tables(spark, folder).prior_marketplace
    rows = m.select(
        "category", "row_ord", "state", "city",
        tx.blank_to_null("store_name").alias("store_name"),
        tx.blank_to_null("item_description").alias("item_description"),
        tx.normalize_price("price").alias("price"),
        F.col("price").alias("price_raw"),
        tx.normalize_rating("star_rating").alias("star_rating"),
        tx.blank_to_null("product_url").alias("product_url"),
        tx.blank_to_null("product_photo_url").alias("product_photo_url"),
    )
    out = sequence_within(rows, ["category"], ["row_ord"], "ord")
    return out.select("category", "ord", "state", "city", "store_name", "item_description", "price",
                      "price_raw", "star_rating", "product_url", "product_photo_url")


# --------------------------------------------------------- quotas and order

def fill_quota(spark: SparkSession, folder: str) -> DataFrame:
    """The first three complete directory-site rows per city, by row order."""
    rows = _directory_site_rows(Tables(spark, folder))
    complete = rows.filter(F.size(checks.missing_fields(preset_name_col(F.col("category"), "repair"))) == 0)
    picked = rank_within(complete, ["category", "state", "city"], ["row_ord"], "rank", limit=QUOTA)
    return picked.select("row_ord", "category", "state", "city", "rank")


def held_per_city(t: Tables, categories: DataFrame, quota: int = QUOTA) -> DataFrame:
    """Rows held and still needed per (category, geo city), including cities with none."""
    held = _directory_site_rows(t).groupBy("category", "state", "city").agg(F.count(F.lit(1)).alias("held"))
    grid = for_each(t.geo_cities.select("city_idx", "state", "city"), "category",
                    distinct_values(categories, "category"))
    out = grid.join(held, ["category", "state", "city"], "left").withColumn(
        "held", F.coalesce("held", F.lit(0)).cast("long"))
    return out.withColumn("needed", F.greatest(F.lit(quota) - F.col("held"), F.lit(0)).cast("long"))


def quota_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Held and still-needed directory rows per city for every category with search terms."""
    t = Tables(spark, folder)
    cats = t.search_terms.select("category").distinct()
    out = held_per_city(t, cats)
    return out.select("category", "city_idx", "state", "city", "held", "needed")


def directory_coverage(spark: SparkSession, folder: str, category: str = "cycling_outdoors") -> DataFrame:
    """Per state: cities, cities at quota, rows held, and rows failing the city check."""
    t = Tables(spark, folder)
    cats = spark.createDataFrame([(category,)], "category string")
    per_city = held_per_city(t, cats)
    by_state = per_city.groupBy("category", "state").agg(
        F.count(F.lit(1)).alias("cities"),
        F.count_if(F.col("needed") == 0).alias("filled"),
        F.sum("held").alias("rows"),
    )
    bad = find_misplaced_rows(t).filter(F.col("category") == category).groupBy("category", "state").agg(
        F.count(F.lit(1)).alias("misplaced"))
    out = by_state.join(bad, ["category", "state"], "left")
    return out.select("category", "state", "cities", "filled", F.col("rows").cast("long").alias("rows"),
                      F.coalesce("misplaced", F.lit(0)).cast("long").alias("misplaced"))


def allocate_unique(spark: SparkSession, folder: str) -> DataFrame:
    """One product per city in city order; a product taken by an earlier city is skipped."""
    t = Tables(spark, folder)
    geo = t.geo_cities.select("city_idx", "state", "city")
    cand = t.prior_marketplace.filter(F.col("product_url").isNotNull()).join(geo, ["state", "city"]).select(
        "category", "city_idx", "product_url", "row_ord")

    def first_available(available: DataFrame) -> DataFrame:
        return rank_within(available, ["category", "city_idx"], ["row_ord"], "_pick", limit=1).drop("_pick")

    picks = allocate(cand, ["category"], "city_idx", "product_url", first_available)
    return picks.select("category", "city_idx", "product_url", "row_ord")


def sort_alphabetical(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each stored row by lower-cased state, then city, then row order."""
    d = Tables(spark, folder).prior_directory
    order = [tx.lower_letters("state").asc_nulls_last(), tx.lower_letters("city").asc_nulls_last(), F.col("row_ord").asc()]
    staged = d.select("row_ord", "category", "state", "city")
    out = sequence_within(staged, ["category"], order, "position")
    return out.select("row_ord", "category", "position")


def sort_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Position by declared state and city order (unknown ones ranked 99) and each state's first row."""
    t = Tables(spark, folder)
    geo = t.geo_cities
    states = geo.groupBy("state").agg(F.min("state_ord").alias("state_rank"))
    cities = geo.groupBy("state", "city").agg(F.min("city_ord").alias("city_rank"))
    rows = _directory_site_rows(t).select("row_ord", "category", "state", "city")
    ranked = rows.join(states, "state", "left").join(cities, ["state", "city"], "left").select(
        "row_ord", "category",
        F.coalesce("state_rank", F.lit(99)).cast("int").alias("state_rank"),
        F.coalesce("city_rank", F.lit(99)).cast("int").alias("city_rank"),
    )
    placed = sequence_within(ranked, ["category"], ["state_rank", "city_rank", "row_ord"], "position")
    starts = placed.groupBy("category", "state_rank").agg(F.min("position").alias("state_start"))
    return placed.join(starts, ["category", "state_rank"]).select(
        "row_ord", "category", "state_rank", "city_rank", "position", "state_start")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First row per exact profile URL within a category; rows with a blank URL all stay."""
    d = Tables(spark, folder).prior_directory.select("row_ord", "category", "profile_url")
    return mg.keep_first(d, ["category"], "profile_url", ["row_ord"])


def merge_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that survive the merge of other sources with the directory-site rows."""
    d = Tables(spark, folder).prior_directory
    return mg.merge_sources(d).select("row_ord", "category")


def source_counts_of(rows: DataFrame) -> DataFrame:
    per_source = rows.groupBy("category", "source").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "is_total", F.lit(False))
    totals = rows.groupBy("category").agg(F.count(F.lit(1)).alias("rows")).select(
        "category", F.lit(None).cast("string").alias("source"), "rows", F.lit(True).alias("is_total"))
    return per_source.unionByName(totals).select("category", "source", "is_total", "rows")


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored directory rows per source and in total, per category."""
    return source_counts_of(Tables(spark, folder).prior_directory)


def shop_locations_of(market: DataFrame) -> DataFrame:
    """Per (category, seller): first row order and distinct (state, city) in first-seen order."""
    shops = market.withColumn("shop", tx.strip_ws("store_name")).filter(
        F.col("shop").isNotNull() & (F.col("shop") != ""))
    pairs = shops.groupBy("category", "shop", "state", "city").agg(F.min("row_ord").alias("seen"))
    folded = pairs.groupBy("category", "shop").agg(
        F.min("seen").alias("first_ord"),
        F.array_sort(F.collect_list(F.struct("seen", "state", "city"))).alias("_pairs"),
    )
    return folded.select(
        "category", "shop", "first_ord",
        F.transform("_pairs", lambda p: F.struct(p["state"].alias("state"), p["city"].alias("city"))).alias(
            "locations"),
    )


def shop_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's distinct (state, city) pairs in the order they first appear."""
    return shop_locations_of(Tables(spark, folder).prior_marketplace)


def scan_listings(spark: SparkSession, folder: str, category: str = "cycling_outdoors") -> DataFrame:
    """One category's stored directory rows by column name, repeats included; none gives no rows."""
    from harvestry.sources.listings import read_category

    return read_category(spark, f"{folder.rstrip('/')}/prior_directory.parquet",
                         Tables(spark, folder).prior_directory.schema, category)


def limit_work(spark: SparkSession, folder: str) -> DataFrame:
    """Trial-run work lists: the first 5 cities, the first state's cities, the first 10 sellers."""
    t = Tables(spark, folder)
    geo = t.geo_cities
    cities = geo.orderBy("city_idx").limit(5).select(
        F.lit("city").alias("item_type"), "city_idx", F.col("city_idx").cast("string").alias("item"))
    first_state = geo.agg(F.min("state_ord").alias("state_ord"))
    state = geo.join(first_state, "state_ord").select(
        F.lit("state").alias("item_type"), "city_idx", F.col("city_idx").cast("string").alias("item"))
    listed = cities.unionByName(state)
    ranked = listed.withColumn("rank", (F.row_number().over(
        Window.partitionBy("item_type").orderBy("city_idx")) - 1).cast("int")).select("item_type", "rank", "item")
    shops = t.prior_marketplace.withColumn("shop", tx.strip_ws("store_name")).filter(
        F.col("shop").isNotNull() & (F.col("shop") != "")).groupBy("shop").agg(F.min("row_ord").alias("first"))
    top = shops.orderBy("first", "shop").limit(10)
    shop_rows = top.select(F.lit("shop").alias("item_type"), "first", "shop").withColumn(
        "rank", (F.row_number().over(Window.partitionBy("item_type").orderBy("first", "shop")) - 1).cast("int")
    ).select("item_type", "rank", F.col("shop").alias("item"))
    return ranked.unionByName(shop_rows)


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs
# above whose results SQL can state directly; the tests compare both.
SOURCE_COUNTS_SQL = r"""
SELECT category, source, false AS is_total, count(*)::BIGINT AS rows FROM prior_directory GROUP BY category, source
UNION ALL
SELECT category, NULL AS source, true AS is_total, count(*)::BIGINT AS rows FROM prior_directory GROUP BY category
"""

QUOTA_GAPS_SQL = r"""
WITH held AS (
  SELECT category, state, city, count(*) AS held FROM prior_directory
  WHERE lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) = 'finder.example'
  GROUP BY ALL
), cats AS (SELECT DISTINCT category FROM search_terms)
SELECT c.category, g.city_idx, g.state, g.city, coalesce(h.held, 0)::BIGINT AS held,
       greatest(3 - coalesce(h.held, 0), 0)::BIGINT AS needed
FROM cats c CROSS JOIN geo_cities g
LEFT JOIN held h ON h.category = c.category AND h.state = g.state AND h.city = g.city
"""

FIRST_PER_PROFILE_SQL = r"""
SELECT row_ord, category, profile_url FROM (
  SELECT row_ord, category, profile_url,
         row_number() OVER (PARTITION BY category, profile_url ORDER BY row_ord) AS rn,
         profile_url IS NULL OR regexp_replace(profile_url, '^\s+|\s+$', '', 'g') = '' AS blank
  FROM prior_directory)
WHERE blank OR rn = 1
"""

ALPHABETICAL_POSITIONS_SQL = r"""
SELECT row_ord, category,
       (row_number() OVER (PARTITION BY category
                           ORDER BY lower(state) NULLS LAST, lower(city) NULLS LAST, row_ord) - 1)::BIGINT AS position
FROM prior_directory
"""

CITY_CHECK_SQL = r"""
WITH aliases AS (
  SELECT lower(city) AS city_key, min(address_alias) AS address_alias FROM city_exceptions GROUP BY 1
)
SELECT d.row_ord,
       d.address IS NULL OR regexp_replace(d.address, '^\s+|\s+$', '', 'g') = ''
       OR coalesce(contains(lower(d.address), coalesce(a.address_alias, lower(d.city))), false) AS passes
FROM prior_directory d LEFT JOIN aliases a ON lower(d.city) = a.city_key
"""

MISPLACED_ROWS_SQL = r"""
WITH aliases AS (
  SELECT lower(city) AS city_key, min(address_alias) AS address_alias FROM city_exceptions GROUP BY 1
), bad AS (
  SELECT d.* FROM prior_directory d LEFT JOIN aliases a ON lower(d.city) = a.city_key
  WHERE lower(regexp_replace(d.source, '^\s+|\s+$', '', 'g')) = 'finder.example'
    AND d.address IS NOT NULL AND regexp_replace(d.address, '^\s+|\s+$', '', 'g') <> ''
    AND NOT coalesce(contains(lower(d.address), coalesce(a.address_alias, lower(d.city))), false)
)
SELECT category, state, city,
       (row_number() OVER (PARTITION BY category, state, city ORDER BY row_ord) - 1)::INT AS slot,
       row_ord, address
FROM bad
"""

# Each seller's distinct (state, city) pairs in first-seen order.
SELLER_LOCATIONS_SQL = r"""
WITH r AS (
  SELECT category, trim(store_name) AS shop, state, city, row_ord FROM prior_marketplace
  WHERE store_name IS NOT NULL AND trim(store_name) <> ''),
pairs AS (SELECT category, shop, state, city, min(row_ord) AS o FROM r GROUP BY ALL)
SELECT category, shop, min(o) AS first_ord,
       list({'state': state, 'city': city} ORDER BY o) AS locations
FROM pairs GROUP BY category, shop
"""

# Name verdicts under each category's keyword and suffix rules.
BLOCKED_NAMES_SQL = r"""
WITH rules AS (
  SELECT DISTINCT category, lower(trim(kind)) AS kind, lower(trim(keyword)) AS kw FROM screen_rules),
d AS (
  SELECT row_ord, category, lower(business_name) AS n,
         category IN ('cycling_outdoors', 'pottery_ceramics') AS suffix_rule
  FROM prior_directory),
by_kw AS (
  SELECT d.row_ord, min(r.kw) AS k FROM d JOIN rules r
    ON r.category = d.category AND r.kind = 'name_keyword' AND contains(d.n, r.kw) GROUP BY d.row_ord),
by_suffix AS (
  SELECT d.row_ord, min(r.kw) AS k FROM d JOIN rules r
    ON r.category = d.category AND r.kind = 'name_suffix' AND d.suffix_rule AND ends_with(rtrim(d.n), r.kw)
  GROUP BY d.row_ord)
SELECT d.row_ord, coalesce(k.k, s.k) IS NOT NULL AS rejected, coalesce(k.k, s.k) AS reason
FROM d LEFT JOIN by_kw k USING (row_ord) LEFT JOIN by_suffix s USING (row_ord)
"""

# Verdicts for rows without tags, by the category's preset.
UNTAGGED_VERDICTS_SQL = r"""
WITH hints AS (
  SELECT DISTINCT category, lower(trim(keyword)) AS kw FROM screen_rules WHERE lower(trim(kind)) = 'name_hint'),
hit AS (
  SELECT d.row_ord FROM prior_directory d JOIN hints h
    ON h.category = d.category AND contains(lower(d.business_name), h.kw) GROUP BY d.row_ord)
SELECT d.row_ord,
       CASE d.category WHEN 'cycling_outdoors' THEN false
                       WHEN 'pottery_ceramics' THEN h.row_ord IS NOT NULL
                       WHEN 'tea_coffee' THEN h.row_ord IS NOT NULL
                       ELSE true END AS accepted
FROM prior_directory d LEFT JOIN hit h USING (row_ord)
"""

# Required fields each stored row lacks under its category's preset.
MISSING_FIELDS_SQL = r"""
WITH f AS (
  SELECT row_ord, category,
         phone IS NULL OR trim(phone) = '' OR trim(phone) = 'N/A' AS no_phone,
         website IS NULL OR trim(website) = '' OR trim(website) = 'N/A' AS no_website,
         business_image_url IS NULL OR trim(business_image_url) = '' OR trim(business_image_url) = 'N/A'
           OR length(trim(business_image_url)) < 5 OR contains(business_image_url, 'default_avatar') AS no_image
  FROM prior_directory),
m AS (
  SELECT row_ord,
         CASE WHEN category IN ('cycling_outdoors', 'pottery_ceramics') THEN
                list_filter([CASE WHEN no_phone THEN 'phone' END, CASE WHEN no_website THEN 'website' END,
                             CASE WHEN no_image THEN 'business_image_url' END], lambda x: x IS NOT NULL)
              WHEN category = 'tea_coffee' THEN
                list_filter([CASE WHEN no_phone THEN 'phone' END, CASE WHEN no_website THEN 'website' END],
                            lambda x: x IS NOT NULL)
              ELSE list_filter([CASE WHEN no_phone THEN 'phone' END], lambda x: x IS NOT NULL) END AS missing
  FROM f)
SELECT row_ord, missing, len(missing) = 0 AS complete FROM m
"""

# Rows kept by the merge of other sources and directory-site rows.
MERGED_ROWS_SQL = r"""
WITH d AS (
  SELECT *, lower(trim(source)) AS src,
         CASE category WHEN 'pottery_ceramics' THEN 'hinted' WHEN 'tea_coffee' THEN 'lenient' ELSE 'strict' END AS preset
  FROM prior_directory),
picked AS (
  SELECT row_ord, category, profile_url, preset, 0 AS part FROM d
  WHERE src IS DISTINCT FROM 'finder.example'
    AND ((preset IN ('lenient', 'hinted') AND src = 'market.example')
         OR (preset = 'strict' AND source IS NOT NULL AND trim(source) <> ''))
  UNION ALL
  SELECT row_ord, category, profile_url, preset, 1 FROM d WHERE src = 'finder.example'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category, profile_url ORDER BY part, row_ord) AS rn,
         profile_url IS NULL OR trim(profile_url) = '' AS blank
  FROM picked)
SELECT row_ord, category FROM ranked WHERE preset = 'lenient' OR blank OR rn = 1
"""

# Directory-site rows in declared state and city order.
DECLARED_ORDER_POSITIONS_SQL = r"""
WITH states AS (SELECT state, min(state_ord) AS state_ord FROM geo_cities GROUP BY state),
r AS (
  SELECT d.row_ord, d.category, coalesce(s.state_ord, 99)::INT AS state_rank, coalesce(g.city_ord, 99)::INT AS city_rank
  FROM prior_directory d
  LEFT JOIN states s ON s.state = d.state
  LEFT JOIN geo_cities g ON g.state = d.state AND g.city = d.city
  WHERE lower(trim(d.source)) = 'finder.example'),
p AS (
  SELECT *, (row_number() OVER (PARTITION BY category ORDER BY state_rank, city_rank, row_ord) - 1)::BIGINT AS position
  FROM r)
SELECT row_ord, category, state_rank, city_rank, position,
       min(position) OVER (PARTITION BY category, state_rank) AS state_start
FROM p
"""

# The first three complete directory-site rows per city.
FIRST_COMPLETE_PER_CITY_SQL = r"""
WITH c AS (
  SELECT row_ord, category, state, city,
         NOT (phone IS NULL OR trim(phone) = '' OR trim(phone) = 'N/A')
         AND (category = 'tea_coffee' OR category NOT IN ('cycling_outdoors', 'pottery_ceramics')
              OR NOT (business_image_url IS NULL OR trim(business_image_url) = '' OR trim(business_image_url) = 'N/A'
                      OR length(trim(business_image_url)) < 5 OR contains(business_image_url, 'default_avatar')))
         AND (category NOT IN ('cycling_outdoors', 'pottery_ceramics', 'tea_coffee')
              OR NOT (website IS NULL OR trim(website) = '' OR trim(website) = 'N/A')) AS ok
  FROM prior_directory WHERE lower(trim(source)) = 'finder.example'),
r AS (SELECT *, (row_number() OVER (PARTITION BY category, state, city ORDER BY row_ord) - 1)::INT AS rank
      FROM c WHERE ok)
SELECT row_ord, category, state, city, rank FROM r WHERE rank < 3
"""

# Stored marketplace rows in published form.
MARKETPLACE_ROWS_SQL = r"""
WITH m AS (
  SELECT *, regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS p FROM prior_marketplace)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY row_ord) - 1)::BIGINT AS ord, state, city,
       CASE WHEN trim(store_name) = '' THEN NULL ELSE store_name END AS store_name,
       CASE WHEN trim(item_description) = '' THEN NULL ELSE item_description END AS item_description,
       CASE WHEN regexp_matches(p, '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(p AS DECIMAL(18,2)) END AS price,
       price AS price_raw,
       CASE WHEN regexp_matches(trim(star_rating), '^[+-]?(\d+(\.\d*)?|\.\d+)$')
            THEN printf('%.2f', trim(star_rating)::DOUBLE)::DOUBLE END AS star_rating,
       CASE WHEN trim(product_url) = '' THEN NULL ELSE product_url END AS product_url,
       CASE WHEN trim(product_photo_url) = '' THEN NULL ELSE product_photo_url END AS product_photo_url
FROM m
"""

# Per state: cities, filled cities, rows held and misplaced rows.
STATE_COVERAGE_SQL = r"""
WITH held AS (
  SELECT state, city, count(*) AS held FROM prior_directory
  WHERE category = 'cycling_outdoors' AND lower(trim(source)) = 'finder.example' GROUP BY ALL),
per_city AS (
  SELECT g.state, g.city, coalesce(h.held, 0) AS held FROM geo_cities g
  LEFT JOIN held h ON h.state = g.state AND h.city = g.city),
aliases AS (SELECT lower(city) AS city_key, min(address_alias) AS address_alias FROM city_exceptions GROUP BY 1),
bad AS (
  SELECT d.state, count(*) AS misplaced FROM prior_directory d LEFT JOIN aliases a ON lower(d.city) = a.city_key
  WHERE d.category = 'cycling_outdoors' AND lower(trim(d.source)) = 'finder.example'
    AND d.address IS NOT NULL AND trim(d.address) <> ''
    AND NOT coalesce(contains(lower(d.address), coalesce(a.address_alias, lower(d.city))), false)
  GROUP BY d.state)
SELECT 'cycling_outdoors' AS category, p.state, count(*)::BIGINT AS cities,
       count(*) FILTER (WHERE p.held >= 3)::BIGINT AS filled, sum(p.held)::BIGINT AS rows,
       coalesce(any_value(b.misplaced), 0)::BIGINT AS misplaced
FROM per_city p LEFT JOIN bad b USING (state)
GROUP BY p.state
"""

# Trial-run work lists: five cities, the first state, ten sellers.
TRIAL_WORK_SQL = r"""
WITH cities AS (
  SELECT 'city' AS item_type, (row_number() OVER (ORDER BY city_idx) - 1)::INT AS rank, city_idx::VARCHAR AS item
  FROM geo_cities ORDER BY city_idx LIMIT 5),
st AS (
  SELECT 'state' AS item_type, (row_number() OVER (ORDER BY city_idx) - 1)::INT AS rank, city_idx::VARCHAR AS item
  FROM geo_cities WHERE state_ord = (SELECT min(state_ord) FROM geo_cities)),
shops AS (
  SELECT trim(store_name) AS shop, min(row_ord) AS first FROM prior_marketplace
  WHERE store_name IS NOT NULL AND trim(store_name) <> '' GROUP BY 1),
top AS (SELECT 'shop' AS item_type, (row_number() OVER (ORDER BY first, shop) - 1)::INT AS rank, shop AS item
        FROM shops ORDER BY first, shop LIMIT 10)
SELECT * FROM cities UNION ALL SELECT * FROM st UNION ALL SELECT * FROM top
"""

# Stored directory-site rows in published form.
DIRECTORY_ROWS_SQL = r"""
WITH d AS (
  SELECT *, trim(regexp_replace(address, '^\s*(?i:open until|closed now).*?\d[\d:.]*\s*(?i:[ap]m)\b\s*', '')) AS a,
         replace(replace(trim(business_image_url), 'il_340x270', 'il_fullxfull'), 'il_75x75', 'il_fullxfull') AS t
  FROM prior_directory WHERE lower(trim(source)) = 'finder.example'),
i AS (SELECT *, CASE WHEN contains(t, ',') THEN regexp_split_to_array(trim(string_split(t, ',')[-1]), '\s+')[1]
                     ELSE t END AS v FROM d)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY row_ord) - 1)::BIGINT AS ord, state, city,
       business_name,
       CASE WHEN a IS NULL OR a = '' THEN coalesce(city, '') || ', ' || coalesce(state, '') ELSE a END AS address,
       CASE WHEN phone IS NULL OR trim(phone) IN ('', 'N/A') THEN 'N/A' ELSE phone END AS phone,
       CASE WHEN regexp_matches(trim(star_rating), '^[+-]?(\d+(\.\d*)?|\.\d+)$')
            THEN printf('%.2f', trim(star_rating)::DOUBLE)::DOUBLE END AS star_rating,
       CASE WHEN website IS NULL OR trim(website) IN ('', 'N/A') THEN 'N/A' ELSE website END AS website,
       profile_url,
       CASE WHEN v IS NULL OR trim(v) = '' OR trim(v) = 'N/A' OR length(v) < 5 OR contains(v, 'default_avatar')
            THEN NULL ELSE v END AS business_image_url,
       'finder.example' AS source
FROM i
"""

# Sequential allocation: cities in order, each taking its first product no earlier city took.
SEQUENTIAL_FIRST_PICKS_SQL = r"""
WITH RECURSIVE cand AS (
  SELECT m.category, g.city_idx, m.product_url, m.row_ord
  FROM prior_marketplace m JOIN geo_cities g ON g.state = m.state AND g.city = m.city
  WHERE m.product_url IS NOT NULL),
ordered AS (
  SELECT category, city_idx, row_number() OVER (PARTITION BY category ORDER BY city_idx) AS k
  FROM (SELECT DISTINCT category, city_idx FROM cand)),
walk(category, k, city_idx, taken, product_url, row_ord) AS (
  SELECT DISTINCT category, 0::BIGINT, NULL::BIGINT, []::VARCHAR[], NULL::VARCHAR, NULL::BIGINT FROM cand
  UNION ALL
  SELECT o.category, o.k, o.city_idx,
         CASE WHEN p.product_url IS NULL THEN w.taken ELSE list_append(w.taken, p.product_url) END,
         p.product_url, p.row_ord
  FROM walk w JOIN ordered o ON o.category = w.category AND o.k = w.k + 1
  LEFT JOIN LATERAL (
    SELECT c.product_url, c.row_ord FROM cand c
    WHERE c.category = o.category AND c.city_idx = o.city_idx AND NOT list_contains(w.taken, c.product_url)
    ORDER BY c.row_ord LIMIT 1) p ON true)
SELECT category, city_idx, product_url, row_ord FROM walk WHERE product_url IS NOT NULL
"""

# One category's stored directory rows, repeats included.
CATEGORY_ROWS_SQL = r"""
SELECT row_ord, category, state, city, business_name, address, phone, star_rating, website, profile_url,
       business_image_url, source
FROM prior_directory WHERE category = 'cycling_outdoors'
"""
