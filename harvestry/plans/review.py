"""Upkeep of stored businesses: fresh evidence on them, reviewers' decisions, and offers to other categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions import checks
from harvestry.functions import rules as rl
from harvestry.functions import text as tx
from harvestry.functions.presets import preset_name_col
from harvestry.operators import extract as ex
from harvestry.operators import pages as pg
from harvestry.operators.ordinal import sequence_within
from harvestry.session import materialize, reuse, scratch_path
from harvestry.sources import listings as ls
from harvestry.sources.tables import DIMENSION_ROW_LIMIT, Tables, checked_broadcast


# ------------------------------------------------------------------- recheck

def newest_captures(captures: DataFrame, urls: DataFrame) -> DataFrame:
    """``url, html, page_id``: the usable capture of each URL that was fetched last. Other html is not shuffled."""
    light = captures.join(urls, "url", "left_semi").select("url", "fetched_at", "page_id", pg.usable(captures).alias("usable"))
    newest = materialize(light.filter("usable").groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("last")).select("last.page_id"))
    wanted = F.broadcast(newest) if newest.count() <= DIMENSION_ROW_LIMIT else newest.hint("merge")
    pages = captures.select("url", "html", "page_id").join(wanted, "page_id", "left_semi")
    return pages.repartition(pg.parse_partitions(captures.sparkSession), "page_id")


def recheck_rows(rows: DataFrame, captures: DataFrame, city_exceptions: DataFrame, screen_rules: DataFrame) -> DataFrame:
    """``row_ord, category, page_id, verdict`` for each row, by the newest capture of its detail page.

    A business is ``closed``, ``moved`` (the page's address names another city) or ``recategorised`` (its tags no longer
    pass the category's rules), else ``ok``; ``unchecked`` without a capture. What is missing is never held
    against it, nor are tags in a category without allow keywords.
    """
    rows = rows.select("row_ord", "category", "city", tx.cut_query("profile_url").alias("url"))
    known = rows.filter("url is not null")
    pages = newest_captures(captures, known.select("url").distinct())
    closed = F.lower("html").contains(pg.CLOSURE_BANNER)
    facts = ex.structured_data(pages.withColumn("closed", closed), carry=("page_id", "closed"))
    facts = facts.select("url", "page_id", "closed", "address", F.array_join("tags", ", ").alias("tags"))
    # Rows without a URL stay out of the join, where they would all be one key.
    judged = known.join(facts, "url", "left").unionByName(rows.filter("url is null"), allowMissingColumns=True)
    judged = rl.with_rules(checks.with_alias(judged, checks.city_aliases(city_exceptions)), rl.rule_arrays(screen_rules))
    moved = ~tx.is_blank("city") & ~checks.city_passes("address", "city", F.col("address_alias"))
    tags = rl.split_tags("tags")
    accepted, _ = rl.classify_tags(tags, preset_name_col(F.col("category"), "repair") == "strict")
    has_rules = F.exists("r_allow", lambda keyword: keyword != "")
    verdict = (F.when(F.col("page_id").isNull(), "unchecked").when(F.col("closed"), "closed").when(moved, "moved")
               .when(has_rules & (F.size(tags) > 0) & ~accepted, "recategorised").otherwise("ok"))
    return judged.select("row_ord", "category", "page_id", verdict.alias("verdict"))


def recheck_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored directory-site business still is what its row says."""
    t = Tables(spark, folder)
    site = t.prior_directory.filter(tx.source_is("source", tx.DIRECTORY_SOURCE))
    return recheck_rows(site, t.captures, t.city_exceptions, t.screen_rules)


# ------------------------------------------------------------------ decisions

MOVED_FOR = "false positive"


def judge_rows(directory: DataFrame, decisions: DataFrame) -> DataFrame:
    """All rows of ``directory`` with ``moved``: whether the newest decision on their category and URL is "wrong".

    URLs are compared without their query. At the same time "keep" wins; other words are no decisions.
    """
    word = F.lower(tx.strip_ws("decision"))
    key = tx.cut_query("profile_url")
    newest = decisions.filter(word.isin("wrong", "keep") & ~tx.is_blank(key)).groupBy("category", key.alias("_url")).agg(
        F.max(F.struct("decided_at", (word == "keep").alias("keep"))).alias("last"))
    wrong = newest.filter(~F.col("last.keep")).select("category", "_url", F.lit(True).alias("moved"))
    can_move = tx.source_is("source", tx.DIRECTORY_SOURCE) & ~tx.is_blank(key)
    site = directory.filter(can_move).withColumn("_url", key).join(wrong, ["category", "_url"], "left").drop("_url")
    return site.withColumn("moved", F.coalesce("moved", F.lit(False))).unionByName(
        directory.filter(~can_move).withColumn("moved", F.lit(False)))


def rejected_entries(moved: DataFrame, rejected: DataFrame) -> DataFrame:
    """Moved rows as entries of the rejected table, numbered after its own."""
    last = rejected.agg(F.coalesce(F.max("reject_id"), F.lit(-1))).first()[0]
    return sequence_within(moved, [], ["row_ord"], "place").select(
        (F.col("place") + last + 1).alias("reject_id"), F.col("category").alias("rejected_from"), "state", "city",
        F.col("business_name").alias("name"), F.lit(None).cast("string").alias("categories"), "phone", "website", "address",
        F.col("star_rating").alias("rating"), "profile_url", F.col("business_image_url").alias("image_url"),
        F.lit(MOVED_FOR).alias("reject_reason"))


def run_review_job(directory: DataFrame, decisions: DataFrame, rejected: DataFrame, progress: DataFrame, out: str) -> DataFrame:
    """Applies the decisions and writes the tables after it; returns what became of each row.

    ``out`` gets ``directory`` without the moved rows, ``rejected`` with their full records added, ``progress``
    without the committed directory work of their cities, and ``recapture``, the list of those cities. All are written
    anew from the given tables, so a job that was stopped can be run again, and applying the same decisions to
    the written tables moves nothing more.
    """
    judged = reuse(judge_rows(directory, decisions))
    moved, kept = judged.filter("moved"), judged.filter("not moved")
    ls.write_snapshot(kept.select(*directory.columns), f"{out}/directory")
    ls.write_snapshot(rejected.unionByName(rejected_entries(moved, rejected)), f"{out}/rejected")

    place = [F.lower(tx.strip_ws(name)).alias(f"_{name}") for name in ("state", "city")]
    cities = moved.select("category", "state", "city").distinct()
    ls.write_snapshot(cities, f"{out}/recapture")
    again = cities.select("category", F.lit("directory").alias("stage"), *place).distinct()
    ls.write_snapshot(progress.select("*", *place).join(again, ["category", "stage", "_state", "_city"], "left_anti").select(
        *progress.columns), f"{out}/progress")

    places = sequence_within(kept.select("row_ord", "category", "moved"), ["category"], ["row_ord"], "ord")
    return places.unionByName(moved.select("row_ord", "category", "moved"), allowMissingColumns=True).select(
        "row_ord", "category", "moved", "ord", F.when(F.col("moved"), F.col("category")).alias("rejected_from"),
        F.when(F.col("moved"), F.lit(MOVED_FOR)).alias("reject_reason"))


def apply_review_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored decisions applied to the stored tables, into a fresh output folder."""
    t = Tables(spark, folder)
    return run_review_job(t.prior_directory, t.review_decisions, t.prior_rejected, t.progress, scratch_path(spark, "review"))


# -------------------------------------------------------------------- routing

def substrings(text, lengths) -> F.Column:
    """All distinct parts of ``text`` that have one of ``lengths``."""
    def of(size):
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda start: F.substring(text, start, size))

    return F.array_distinct(F.flatten(F.transform(lengths, of)))


def tag_matches(tags: DataFrame, keywords: DataFrame) -> DataFrame:
    """``tag, target`` for each of the distinct ``tags`` that contains, or is contained in, a keyword of ``target``.

    ``keywords`` has ``target, keyword``. Parts of tags as long as some keyword are looked up among the keywords, and
    tags among the parts of keywords, so no tag meets a keyword that it has nothing in common with.
    """
    sizes = sorted(row[0] for row in keywords.select(F.length("keyword")).distinct().collect())
    parts = tags.select("tag", F.explode(substrings(F.col("tag"), F.array(*[F.lit(size) for size in sizes]))).alias("keyword"))
    containing = parts.join(checked_broadcast(keywords, "route keywords"), "keyword").select("tag", "target")
    length = F.length("keyword")
    pieces = keywords.select("target", F.explode(substrings(F.col("keyword"), F.sequence(F.lit(1), length))).alias("tag")).distinct()
    contained = tags.join(pieces, "tag").select("tag", "target")
    return containing.unionByName(contained).distinct()


def route_rows(rejected: DataFrame, categories: DataFrame, screen_rules: DataFrame) -> DataFrame:
    """``reject_id, rejected_from, target, matches``: the other category whose allow keywords most tags match.

    Ties go to the category declared first. Businesses without a match have no target and 0 matches.
    """
    allow = screen_rules.filter(F.lower(tx.strip_ws("kind")) == "allow").select(
        F.col("category").alias("target"), F.lower(tx.strip_ws("keyword")).alias("keyword")).filter("keyword <> ''").distinct()
    declared = categories.select(F.col("category").alias("target"), "category_ord")
    keywords = reuse(allow.join(declared, "target", "left_semi"))
    none = rejected.select("reject_id", "rejected_from")
    if keywords.isEmpty():
        return none.select("*", F.lit(None).cast("string").alias("target"), F.lit(0).cast("long").alias("matches"))
    tagged = rejected.select("reject_id", "rejected_from", F.explode(F.array_distinct(rl.split_tags("categories"))).alias("tag"))
    matches = tag_matches(tagged.select("tag").distinct(), keywords)
    counts = tagged.join(matches, "tag").filter("target <> rejected_from").groupBy("reject_id", "target").agg(F.count("*").alias("matches"))
    rank = F.struct((-F.col("matches")).alias("less"), "category_ord", "target")
    best = counts.join(declared, "target").groupBy("reject_id").agg(F.min(rank).alias("best"))
    return none.join(best, "reject_id", "left").select(
        "reject_id", "rejected_from", F.col("best.target").alias("target"), F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("matches"))


def run_routing_job(t: Tables, out: str) -> DataFrame:
    """Routes the rejected businesses and writes their full records to ``<out>/routed``, by target category."""
    routes = reuse(route_rows(t.prior_rejected, t.categories, t.screen_rules))
    records = t.prior_rejected.join(routes.filter("target is not null").select("reject_id", F.col("target").alias("category")), "reject_id")
    ls.write_partitioned(records, f"{out}/routed", sort_by=["reject_id"])
    return routes


def route_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The category that each rejected business should be offered to."""
    return run_routing_job(Tables(spark, folder), scratch_path(spark, "routing"))


# Reference SQL (DuckDB, tables registered as views under their names).

# Rows that the newest decision on their URL calls wrong, and the positions of the others.
REVIEWED_ROWS_SQL = r"""
WITH d AS (
  SELECT category, split_part(profile_url, '?', 1) AS url, decided_at, lower(trim(decision)) = 'keep' AS keep
  FROM review_decisions WHERE lower(trim(decision)) IN ('wrong', 'keep')),
newest AS (SELECT category, url, arg_max(keep, (decided_at, keep)) AS keep FROM d WHERE trim(url) <> '' GROUP BY ALL),
judged AS (
  SELECT p.row_ord, p.category, lower(trim(p.source)) = 'finder.example' AND n.keep IS NOT NULL AND NOT n.keep AS m
  FROM prior_directory p LEFT JOIN newest n ON n.category = p.category AND n.url = split_part(p.profile_url, '?', 1)),
flagged AS (SELECT row_ord, category, coalesce(m, false) AS moved FROM judged)
SELECT row_ord, category, moved,
       CASE WHEN NOT moved THEN (row_number() OVER (PARTITION BY category, moved ORDER BY row_ord) - 1)::BIGINT END AS ord,
       CASE WHEN moved THEN category END AS rejected_from, CASE WHEN moved THEN 'false positive' END AS reject_reason
FROM flagged
"""

# The category whose allow keywords match most tags, over all pairs of tags and keywords.
ROUTED_BUSINESSES_SQL = r"""
WITH tags AS (
  SELECT DISTINCT reject_id, rejected_from, lower(trim(tag)) AS tag
  FROM (SELECT reject_id, rejected_from, unnest(string_split(categories, ',')) AS tag FROM prior_rejected) WHERE trim(tag) <> ''),
keywords AS (
  SELECT DISTINCT c.category, c.category_ord, lower(trim(r.keyword)) AS keyword
  FROM screen_rules r JOIN categories c USING (category) WHERE lower(trim(r.kind)) = 'allow' AND trim(r.keyword) <> ''),
counts AS (
  SELECT t.reject_id, k.category, k.category_ord, count(DISTINCT t.tag) AS matches
  FROM tags t JOIN keywords k ON k.category <> t.rejected_from AND (contains(t.tag, k.keyword) OR contains(k.keyword, t.tag))
  GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY reject_id ORDER BY matches DESC, category_ord, category) AS place FROM counts)
SELECT p.reject_id, p.rejected_from, b.category AS target, coalesce(b.matches, 0)::BIGINT AS matches
FROM prior_rejected p LEFT JOIN best b ON b.reject_id = p.reject_id AND b.place = 1
"""
