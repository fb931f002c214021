"""Work lists: which cities, pages and sellers a run needs, and what is still pending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestry.functions import checks
from harvestry.functions import text as tx
from harvestry.functions.presets import PRESET_BY_CATEGORY, PRESETS
from harvestry.operators.ordinal import distinct_values, for_each, sequence_within
from harvestry.sources.tables import Tables

MARKETPLACE_PAGES = 5
SLOT_QUOTA = 5
CITY_STAGES = ("directory", "marketplace", "repair")
DEFAULT_CATEGORIES = ("cycling_outdoors", "pottery_ceramics", "tea_coffee")


def run_cities(geo: DataFrame, state: str | None = None) -> DataFrame:
    """Cities of a run in declared order, optionally one state (full name or postal abbreviation)."""
    rows = geo
    if state is not None:
        f = state.lower()
        rows = rows.filter((F.lower("state") == f) | (F.lower("abbrev") == f))
    return sequence_within(rows, [], ["state_ord", "city_ord", "city_idx"], "run_idx")


def geo_targets(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The run's cities with a running index, optionally limited to one state."""
    out = run_cities(Tables(spark, folder).geo_cities, state)
    return out.select("city_idx", "state", "abbrev", "city", "state_ord", "city_ord", "postal_code", "run_idx")


def search_requests(t: Tables, categories: dict[str, str], cities: DataFrame | None = None) -> DataFrame:
    """Search-page URLs per (preset, category, city, term, page).

    ``categories`` maps category slug to preset name; ``cities`` (category,
    city_idx, state, city) replaces the geo cities when given. Location is
    "city, state", replaced in repair by the city's search override; values are
    form-encoded.
    """
    spark = t.spark
    conf = spark.createDataFrame(
        [(c, p, PRESETS[p].pages, PRESETS[p].first_term_only, PRESETS[p].offset_always)
         for c, p in categories.items()],
        "category string, preset string, pages int, first_only boolean, offset_always boolean",
    )
    terms = t.search_terms.distinct().join(F.broadcast(conf), "category").filter(
        ~F.col("first_only") | (F.col("term_ord") == 0))
    if cities is None:
        geo = checks.with_alias(t.geo_cities.select("city_idx", "state", "city"),
                                checks.city_aliases(t.city_exceptions))
        grid = for_each(geo, "category", categories).join(terms, "category")
    else:
        geo = checks.with_alias(cities.select("category", "city_idx", "state", "city"),
                                checks.city_aliases(t.city_exceptions))
        grid = geo.join(terms, "category")
    grid = grid.withColumn("page", F.explode(F.sequence(F.lit(0), F.col("pages") - 1)))
    location = F.when((F.col("preset") == "repair") & F.col("search_location").isNotNull(),
                      F.col("search_location")).otherwise(F.concat_ws(", ", "city", "state"))
    offset = F.when((F.col("page") > 0) | F.col("offset_always"),
                    F.concat(F.lit("&start="), (F.col("page") * 10).cast("string"))).otherwise(F.lit(""))
    url = F.concat(F.lit("https://finder.example/search?find_desc="), tx.form_encode("term"),
                   F.lit("&find_loc="), tx.form_encode(location), offset)
    return grid.select("preset", "category", "city_idx", "state", "city", "term_ord",
                       F.col("page").cast("int").alias("page"), url.alias("url"))


def directory_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Search-page URLs of every category with search terms, under its own preset."""
    t = Tables(spark, folder)
    cats = [r[0] for r in t.search_terms.select("category").distinct().collect()]
    mapping = {c: PRESET_BY_CATEGORY.get(c, "strict") for c in cats}
    out = search_requests(t, mapping)
    return out.select("category", "city_idx", "state", "city", "term_ord", "page", "url")


def slot_plan(t: Tables, quota: int = SLOT_QUOTA) -> DataFrame:
    """Per (category, city, subcategory): role "slot" (with 0-based slot) or "reserve"."""
    subs = t.subcategories.distinct()
    n = subs.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    grid = for_each(t.geo_cities.select("city_idx"), "category", distinct_values(subs, "category")).join(
        subs.join(n, "category"), "category")
    reserve = (F.col("n") > quota) & (F.col("sub_ord") == F.pmod(F.col("city_idx"), F.col("n")))
    staged = grid.withColumn("role", F.when(reserve, F.lit("reserve")).otherwise(F.lit("slot")))
    w = Window.partitionBy("category", "city_idx", "role").orderBy("sub_ord")
    slot = F.when(F.col("role") == "slot", (F.row_number().over(w) - 1).cast("int"))
    return staged.withColumn("slot", slot).select("category", "city_idx", "sub_ord", "label", "path", "role", "slot")


def rotate_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Which subcategories fill a city's five slots and which one is held in reserve."""
    return slot_plan(Tables(spark, folder)).select("category", "city_idx", "sub_ord", "label", "role", "slot")


def category_page_requests(t: Tables) -> DataFrame:
    """Category-page URLs per (category, city, subcategory, page 1..5)."""
    geo = t.geo_cities
    subs = t.subcategories.distinct()
    location = F.when(F.col("postal_code").isNull(), F.col("state")).otherwise(
        F.concat_ws(", ", "city", "postal_code"))
    grid = for_each(geo, "category", distinct_values(subs, "category")).join(subs, "category").withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.lit(MARKETPLACE_PAGES))))
    paging = F.when(F.col("page") > 1, F.concat(F.lit("&page="), F.col("page").cast("string"))).otherwise(F.lit(""))
    url = F.concat(F.lit("https://market.example/c/"), F.col("path"), F.lit("?location="),
                   tx.percent_encode(location), paging)
    return grid.select("category", "city_idx", "state", "city", "sub_ord",
                       F.col("page").cast("int").alias("page"), url.alias("url"))


def marketplace_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Category-page URLs for every city, subcategory and page 1 to 5."""
    return category_page_requests(Tables(spark, folder)).select("category", "city_idx", "sub_ord", "page", "url")


def _committed(progress: DataFrame) -> DataFrame:
    return progress.filter(F.col("committed_at").isNotNull())


def pending_cities(t: Tables, categories: list[str], stages=CITY_STAGES) -> DataFrame:
    """Geo cities not yet committed, per (category, city stage)."""
    spark = t.spark
    p = t.progress
    every = sorted(set(categories) | set(distinct_values(p, "category")))
    grid = for_each(for_each(t.geo_cities.select("city_idx", "state", "city"), "category", every), "stage", stages)
    done = _committed(p).select(
        "category", "stage",
        F.lower(tx.strip_ws("state")).alias("_s"), F.lower(tx.strip_ws("city")).alias("_c")).distinct()
    keyed = grid.withColumn("_s", F.lower(tx.strip_ws("state"))).withColumn("_c", F.lower(tx.strip_ws("city")))
    return keyed.join(done, ["category", "stage", "_s", "_c"], "left_anti").drop("_s", "_c")


def pending_shops(t: Tables, categories: list[str]) -> DataFrame:
    shops = t.prior_marketplace.filter(F.col("category").isin(*categories)).select(
        "category", tx.strip_ws("store_name").alias("item")).filter(
        F.col("item").isNotNull() & (F.col("item") != "")).distinct()
    done = _committed(t.progress).filter(F.col("stage") == "shops").select(
        "category", F.col("shop_name").alias("item")).distinct()
    return shops.join(done, ["category", "item"], "left_anti").withColumn("stage", F.lit("shops"))


def pending_work(spark: SparkSession, folder: str) -> DataFrame:
    """Cities and sellers of each stage not yet committed, for the crawled categories."""
    t = Tables(spark, folder)
    cats = list(DEFAULT_CATEGORIES)
    cities = pending_cities(t, cats).filter(F.col("category").isin(*cats)).select(
        "category", "stage", F.col("city_idx").cast("string").alias("item"))
    return cities.unionByName(pending_shops(t, cats).select("category", "stage", "item"))


def resume_pending_work(spark: SparkSession, folder: str) -> DataFrame:
    """City work items not yet committed, over every category in progress plus the defaults."""
    t = Tables(spark, folder)
    return pending_cities(t, list(DEFAULT_CATEGORIES)).select("category", "stage", "city_idx", "state", "city")


# Reference SQL (DuckDB, tables registered as views under their names).

# Every city with its 0-based position in declared order.
RUN_CITIES_SQL = r"""
SELECT city_idx, state, abbrev, city, state_ord, city_ord, postal_code,
       (row_number() OVER (ORDER BY state_ord, city_ord, city_idx) - 1)::BIGINT AS run_idx
FROM geo_cities
"""

# Slot or reserve role of each subcategory per city (quota 5).
SUBCATEGORY_ROLES_SQL = r"""
WITH subs AS (SELECT DISTINCT category, sub_ord, label, path FROM subcategories),
n AS (SELECT category, count(*) AS n FROM subs GROUP BY category),
grid AS (
  SELECT s.category, g.city_idx, s.sub_ord, s.label,
         CASE WHEN n.n > 5 AND s.sub_ord = g.city_idx % n.n THEN 'reserve' ELSE 'slot' END AS role
  FROM geo_cities g CROSS JOIN subs s JOIN n USING (category))
SELECT category, city_idx, sub_ord, label, role,
       CASE WHEN role = 'slot'
            THEN (row_number() OVER (PARTITION BY category, city_idx, role ORDER BY sub_ord) - 1)::INT END AS slot
FROM grid
"""

# Marketplace category-page URLs, pages 1 to 5.
CATEGORY_PAGE_URLS_SQL = r"""
WITH subs AS (SELECT DISTINCT category, sub_ord, label, path FROM subcategories)
SELECT s.category, g.city_idx, s.sub_ord, p.page::INT AS page,
       'https://market.example/c/' || s.path || '?location='
         || url_encode(CASE WHEN g.postal_code IS NULL THEN g.state ELSE g.city || ', ' || g.postal_code END)
         || CASE WHEN p.page > 1 THEN '&page=' || p.page::VARCHAR ELSE '' END AS url
FROM geo_cities g CROSS JOIN subs s CROSS JOIN range(1, 6) AS p(page)
"""

# Directory search-page URLs under each category's crawl preset.
SEARCH_PAGE_URLS_SQL = r"""
WITH conf(category, preset, pages, first_only) AS (
  VALUES ('cycling_outdoors', 'strict', 3, false), ('pottery_ceramics', 'hinted', 3, false),
         ('tea_coffee', 'lenient', 4, true)),
terms AS (
  SELECT DISTINCT t.category, t.term_ord, t.term, c.pages
  FROM search_terms t JOIN conf c USING (category)
  WHERE NOT c.first_only OR t.term_ord = 0)
SELECT t.category, g.city_idx, g.state, g.city, t.term_ord, p.page::INT AS page,
       'https://finder.example/search?find_desc=' || replace(url_encode(t.term), '%20', '+')
         || '&find_loc=' || replace(url_encode(g.city || ', ' || g.state), '%20', '+')
         || CASE WHEN p.page > 0 THEN '&start=' || (10 * p.page)::VARCHAR ELSE '' END AS url
FROM geo_cities g CROSS JOIN terms t CROSS JOIN LATERAL range(0, t.pages) AS p(page)
"""

# City and seller work items not committed yet.
PENDING_ITEMS_SQL = r"""
WITH cats AS (SELECT * FROM (VALUES ('cycling_outdoors'), ('pottery_ceramics'), ('tea_coffee')) v(category)),
stages AS (SELECT * FROM (VALUES ('directory'), ('marketplace'), ('repair')) v(stage)),
done AS (
  SELECT DISTINCT category, stage, lower(trim(state)) AS s, lower(trim(city)) AS c FROM progress
  WHERE committed_at IS NOT NULL),
shops AS (
  SELECT DISTINCT m.category, trim(m.store_name) AS item FROM prior_marketplace m JOIN cats USING (category)
  WHERE m.store_name IS NOT NULL AND trim(m.store_name) <> '')
SELECT k.category, st.stage, g.city_idx::VARCHAR AS item
FROM cats k CROSS JOIN stages st CROSS JOIN geo_cities g
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.category = k.category AND d.stage = st.stage
                  AND d.s = lower(trim(g.state)) AND d.c = lower(trim(g.city)))
UNION ALL
SELECT s.category, 'shops', s.item FROM shops s
WHERE NOT EXISTS (SELECT 1 FROM progress p WHERE p.category = s.category AND p.stage = 'shops'
                  AND p.shop_name = s.item AND p.committed_at IS NOT NULL)
"""

# City work items not committed yet, over every category in progress.
RESUMABLE_CITIES_SQL = r"""
WITH cats AS (
  SELECT category FROM (VALUES ('cycling_outdoors'), ('pottery_ceramics'), ('tea_coffee')) v(category)
  UNION SELECT DISTINCT category FROM progress),
stages AS (SELECT * FROM (VALUES ('directory'), ('marketplace'), ('repair')) v(stage)),
done AS (
  SELECT DISTINCT category, stage, lower(trim(state)) AS s, lower(trim(city)) AS c FROM progress
  WHERE committed_at IS NOT NULL)
SELECT k.category, st.stage, g.city_idx, g.state, g.city
FROM cats k CROSS JOIN stages st CROSS JOIN geo_cities g
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.category = k.category AND d.stage = st.stage
                  AND d.s = lower(trim(g.state)) AND d.c = lower(trim(g.city)))
"""
