"""End-to-end directory job and its intermediate views.

``build_business_directory`` turns the stored search and detail pages of each
category into three screened, verified businesses per city. Writes go to an
output folder: the directory-site rows (one partition per category, replaced),
the audit and rejected logs (append-only, strict preset only), the metadata
table (upserted) and the progress table (one committed row per city).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions import checks
from harvestry.functions import rules as rl
from harvestry.functions import text as tx
from harvestry.functions.presets import PRESET_BY_CATEGORY, PRESETS
from harvestry.operators import directory as dr
from harvestry.operators import pages as pg
from harvestry.plans.work import search_requests
from harvestry.session import materialize, reuse
from harvestry.sources.tables import Tables


def crawl_presets(t: Tables, categories: list[str] | None = None) -> dict[str, str]:
    if categories is None:
        categories = sorted(r[0] for r in t.search_terms.select("category").distinct().collect())
    return {c: PRESET_BY_CATEGORY.get(c, "strict") for c in categories}


def known_profiles(t: Tables) -> DataFrame:
    """Profile URLs already among each category's directory-site rows (``key`` exact, ``cut`` without query)."""
    rows = t.prior_directory.filter(tx.source_is("source", tx.DIRECTORY_SOURCE)).filter(
        F.col("profile_url").isNotNull())
    return rows.select("category", F.col("profile_url").alias("key"),
                       tx.cut_query("profile_url").alias("cut")).distinct()


def drop_known(cands: DataFrame, known: DataFrame) -> DataFrame:
    """Drops candidates already known; repair compares URLs without their query."""
    exact = known.select("category", F.col("key").alias("profile_url"), F.lit(False).alias("_repair")).distinct()
    cut = known.select("category", F.col("cut").alias("profile_url"), F.lit(True).alias("_repair")).distinct()
    keys = exact.unionByName(cut)
    staged = cands.withColumn("_repair", F.col("preset") == "repair")
    return staged.join(keys, ["category", "profile_url", "_repair"], "left_anti").drop("_repair")


def screened_candidates(t: Tables, presets: dict[str, str], needed: DataFrame | None = None,
                        cities: DataFrame | None = None, known: DataFrame | None = None,
                        choice: DataFrame | None = None) -> DataFrame:
    """Candidates of kept search pages with both screening phases and the city's ``needed``.

    ``cities`` (category, city_idx, state, city) and ``needed`` (category, city_idx,
    needed) override the geo cities and the quota of every city; profiles in ``known``
    (see ``known_profiles``) get no row. ``choice`` is as in ``scan_pages``.
    """
    requests = search_requests(t, presets, cities)
    pages = reuse(pg.scan_pages(t.captures, kinds=("search", "detail"), usable_only=True, choice=choice))
    cards = dr.raw_cards(pages.filter(F.col("kind") == "search"), requests)
    status = dr.search_page_status(requests, cards)
    kept = dr.first_bad_cut(status, ["preset", "category", "city_idx", "term_ord"]).filter("kept").drop("bad", "kept")
    rules = rl.rule_arrays(t.screen_rules)
    cands = dr.search_candidates(kept, cards, rules)
    if known is not None:
        cands = drop_known(cands, known)
    cands = materialize(dr.phase_one(rl.with_rules(cands, rules)))
    survivors = cands.filter("p1")
    details = materialize(dr.details_for(survivors, pages.filter(F.col("kind") == "detail")))
    enriched = dr.enrich(cands, details)
    aliased = checks.with_alias(enriched, checks.city_aliases(t.city_exceptions))
    screened = dr.phase_two(aliased)
    if needed is None:
        screened = screened.withColumn("needed", F.lit(dr.QUOTA))
    else:
        screened = screened.join(needed, ["category", "city_idx"], "left").withColumn(
            "needed", F.coalesce("needed", F.lit(0)).cast("int"))
    return screened


def select_directory(t: Tables, presets: dict[str, str]) -> DataFrame:
    """Flagged candidates (examined, selected) for every crawled category."""
    screened = reuse(screened_candidates(t, presets))
    unique = [c for c, p in presets.items() if PRESETS[p].unique]
    plain = [c for c, p in presets.items() if not PRESETS[p].unique]
    parts = []
    if unique:
        parts.append(dr.select_businesses(screened.filter(F.col("category").isin(*unique)), True))
    if plain:
        parts.append(dr.select_businesses(screened.filter(F.col("category").isin(*plain)), False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chosen_rows(flagged: DataFrame) -> DataFrame:
    """Selected businesses as published directory rows, with the city and candidate order that rank them."""
    return flagged.filter("selected").select(
        "category", "city_idx", *dr.CANDIDATE_ORDER, "state", "city",
        F.col("name").alias("business_name"),
        tx.clean_address("address").alias("address"),
        tx.na_if_missing("phone").alias("phone"),
        F.col("rating").alias("star_rating"),
        tx.na_if_missing("website").alias("website"),
        "profile_url",
        tx.normalize_image("image_url").alias("business_image_url"),
        F.lit(tx.DIRECTORY_SOURCE).alias("source"),
    )


def audit_records(flagged: DataFrame, rules: DataFrame, extra: tuple = ()) -> DataFrame:
    chosen = rl.with_rules(flagged.filter("selected").drop(*[f"r_{k}" for k in rl.RULE_KINDS]), rules)
    return chosen.select("category", "state", "city", F.col("name").alias("name"), "categories",
                         "profile_url", rl.suspicious("categories").alias("suspicious"), *extra)


def rejected_records(flagged: DataFrame, extra: tuple = ()) -> DataFrame:
    """Examined candidates rejected on detail tags that are otherwise complete."""
    complete = (~tx.is_missing("phone") & ~tx.is_missing("website") & ~tx.is_blank("address")
                & ~checks.image_missing("image_url"))
    rows = flagged.filter(F.col("examined") & (F.col("stage") == "tags") & complete)
    return rows.select(
        "category", "state", "city", "name", "categories", "phone", "website",
        F.coalesce(tx.blank_to_null(tx.strip_hours("address")), F.col("address")).alias("address"),
        "rating", "profile_url", "image_url",
        F.lit("detail_tags").alias("rejected_from"), F.col("reason").alias("reject_reason"), *extra,
    )


def build_business_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Three screened, verified businesses per city for every crawled category."""
    from harvestry.plans.jobs import run_directory_job
    from harvestry.session import scratch_path

    return run_directory_job(spark, folder, scratch_path(spark, "directory"))


def screen_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Two-phase verdict for every candidate: first failing stage and reason, or accepted."""
    t = Tables(spark, folder)
    s = screened_candidates(t, crawl_presets(t))
    stage = F.when(~F.col("p1"), F.lit("card")).otherwise(F.col("stage"))
    reason = F.when(~F.col("p1"), F.col("p1_reason")).otherwise(F.col("reason"))
    return s.select("preset", "category", "city_idx", "term_ord", "page", "pos", "profile_url", "name",
                    "verified", stage.alias("stage"), reason.alias("reason"),
                    (F.col("p1") & F.col("p2")).alias("accepted"))


def found_candidates(t: Tables) -> DataFrame:
    """Candidate businesses of every usable requested search page."""
    presets = crawl_presets(t)
    requests = search_requests(t, presets)
    pages = pg.scan_pages(t.captures, kinds=("search",), usable_only=True)
    cards = dr.raw_cards(pages, requests)
    return dr.search_candidates(requests, cards, rl.rule_arrays(t.screen_rules)).drop("url")


def extract_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate businesses of the requested search pages with their card fields."""
    return found_candidates(Tables(spark, folder))


def extract_business_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable detail page's phone, website, address, rating, image, tags and closure flag."""
    t = Tables(spark, folder)
    pages = pg.scan_pages(t.captures, kinds=("detail",), usable_only=True)
    presets = pages.select(F.col("url"), F.col("category"))
    mapping = crawl_presets(t)
    from harvestry.functions.presets import preset_name_col

    keyed = presets.select(preset_name_col(F.col("category"), "strict", mapping).alias("preset"),
                           F.col("url").alias("profile_url"))
    return dr.details_for(keyed, pages)


def enrich_with_details(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates after detail values override their card values."""
    t = Tables(spark, folder)
    s = screened_candidates(t, crawl_presets(t))
    return s.select("preset", "category", "city_idx", "term_ord", "page", "pos", "name", "profile_url",
                    "phone", "website", "address", "rating", "image_url", "categories", "verified")


def cap_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Which candidates each city examined under the per-page cap, and which it selected."""
    t = Tables(spark, folder)
    flagged = select_directory(t, crawl_presets(t))
    return flagged.select("preset", "category", "city_idx", "term_ord", "page", "pos", "profile_url",
                          "p1", "p2", "examined", "selected")


def quarantine_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Examined candidates rejected on detail-page tags that are otherwise complete (strict)."""
    t = Tables(spark, folder)
    presets = {c: p for c, p in crawl_presets(t).items() if PRESETS[p].logs}
    return rejected_records(select_directory(t, presets))


def resolve_websites(spark: SparkSession, folder: str) -> DataFrame:
    """Website of every usable detail page under each crawl preset's link order."""
    details = extract_business_details(spark, folder)
    return details.select("preset", "profile_url", F.col("d_website").alias("website"))
