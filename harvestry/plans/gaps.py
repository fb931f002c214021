"""Fills cities that lack businesses from detail pages that any earlier search has captured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions import checks
from harvestry.functions import html as hx
from harvestry.functions import rules as rl
from harvestry.functions import text as tx
from harvestry.functions.presets import preset_flag, preset_name_col
from harvestry.operators import extract as ex
from harvestry.operators import pages as pg
from harvestry.operators.allocation import allocate_unique
from harvestry.operators.directory import resolve_website
from harvestry.operators.ordinal import rank_within, sequence_within
from harvestry.plans.directory import audit_records
from harvestry.plans.listings import held_per_city
from harvestry.session import reuse, scratch_path
from harvestry.sources import listings as ls
from harvestry.sources.tables import Tables

BUSINESS = schemas.struct(*[(f.name, f.dataType) for f in ex.DETAIL_SCHEMA.fields], ("name", schemas.S), ("paragraphs", ex.ARR))
REDIRECT = "/redir?url="


def _locate_business(url, doc):
    root = hx.parse(doc)
    blocks = hx.json_ld_blocks(root)
    names = [b["name"] for b in blocks if b.get("@type") == "LocalBusiness" and isinstance(b.get("name"), str)]
    data = {f"ld_{name}": value for name, value in hx.structured_fields(blocks).items()}
    return [{"url": url, **hx.business_details(root), **data, "name": names[0] if names else None, "paragraphs": hx.paragraphs(root)}]


def captured_businesses(pages: DataFrame, screen_rules: DataFrame) -> DataFrame:
    """Open, accepted and complete businesses of usable detail pages, with the place that their address ends with.

    What is complete follows from the preset of the page's category.
    """
    raw = ex.map_pages(pages, _locate_business, BUSINESS, carry=("category", "page_id", "fetched_at"))
    preset = preset_name_col(F.col("category"), "repair")
    phones = F.filter(F.transform("paragraphs", lambda text: ex.find_phone(text, True)), lambda phone: phone.isNotNull())
    link = F.exists("redirects", lambda a: a["href"].contains(REDIRECT))
    website = resolve_website(F.col("redirects"), F.col("website_link"), preset_flag(preset, "website_param_first"))
    parts = F.transform(F.split("ld_address", ","), lambda part: tx.lower_letters(tx.strip_ws(part)))
    rows = raw.select(
        "category", "page_id", "fetched_at", tx.cut_query("url").alias("profile_url"), "name",
        F.coalesce("phone_link", F.try_element_at(phones, F.lit(1))).alias("phone"),
        F.when(link, F.coalesce(website, F.lit(REDIRECT))).alias("website"), F.col("image").alias("image_url"),
        F.col("ld_address").alias("address"), tx.round2(F.col("ld_rating")).alias("rating"), F.array_join("ld_tags", ", ").alias("categories"),
        F.try_element_at(parts, F.lit(-2)).alias("place"), F.try_element_at(parts, F.lit(-1)).alias("region"))
    accepted, _ = rl.classify_tags(rl.split_tags("categories"), preset == "strict")
    complete = F.size(checks.missing_fields(preset, "phone", "website", "image_url")) == 0
    return rl.drop_rules(rl.with_rules(rows.filter(complete), rl.rule_arrays(screen_rules)).filter(accepted))


def open_places(t: Tables) -> DataFrame:
    """Cities that still need businesses, under each name that an address may end with."""
    needed = held_per_city(t, t.search_terms.select("category").distinct()).filter("needed > 0").select("category", "city_idx", "needed")
    cities = checks.with_alias(t.geo_cities, checks.city_aliases(t.city_exceptions))
    name = tx.lower_letters(tx.strip_ws(F.coalesce(tx.blank_to_null("address_alias"), "city")))
    regions = F.array_distinct(F.array(*[tx.lower_letters(tx.strip_ws(c)) for c in ("state", "abbrev")]))
    return cities.select("city_idx", "state", "city", name.alias("place"), F.explode(regions).alias("region")).join(needed, "city_idx")


def gap_picks(t: Tables) -> DataFrame:
    """Businesses for the open cities, ``rank``ed per city: earliest capture first, each URL once per category."""
    places = reuse(open_places(t))
    pages = pg.scan_pages(t.captures, kinds=("detail",), usable_only=True)
    closed = F.coalesce(F.lower("html").contains(pg.CLOSURE_BANNER), F.lit(False))
    pages = pages.join(places.select("category").distinct(), "category", "left_semi").filter(~closed)
    site = t.prior_directory.filter(tx.source_is("source", tx.DIRECTORY_SOURCE)).select("category", "profile_url")
    known = site.unionByName(t.prior_rejected.select(F.col("rejected_from").alias("category"), "profile_url"))
    known = known.select("category", tx.cut_query("profile_url").alias("profile_url")).filter("profile_url is not null").distinct()
    found = captured_businesses(pages, t.screen_rules).join(known, ["category", "profile_url"], "left_anti")
    # Pages of one business that differ in their query alone stand once per city.
    fits = found.join(places, ["category", "place", "region"])
    fits = reuse(rank_within(fits, ["category", "city_idx", "profile_url"], ["fetched_at", "page_id"], "_copy", limit=1).drop("_copy"))

    def earliest(available: DataFrame) -> DataFrame:
        ranked = rank_within(available, ["category", "city_idx"], ["fetched_at", "page_id"], "_place")
        return ranked.filter("_place < needed").drop("_place")

    light = fits.select("category", "city_idx", "profile_url", "fetched_at", "page_id", "needed")
    picks = rank_within(allocate_unique(light, ["category"], "city_idx", "profile_url", earliest),
                        ["category", "city_idx"], ["fetched_at", "page_id"], "rank")
    return fits.join(picks.select("category", "city_idx", "page_id", "rank"), ["category", "city_idx", "page_id"])


def run_gap_job(t: Tables, out: str) -> DataFrame:
    """Picks businesses for the open cities and returns ``category, city_idx, rank, profile_url, page_id``.

    ``out`` gets ``directory``, the stored rows followed by the new ones, and ``audit``, the new ones' records where
    the category keeps a log. Both are written anew from the given tables, so a job that was stopped can be run
    again, and a run on the written directory finds its cities filled.
    """
    picks = reuse(gap_picks(t))
    last = t.prior_directory.agg(F.coalesce(F.max("row_ord"), F.lit(-1))).first()[0]
    rows = sequence_within(picks, [], ["category", "city_idx", "rank"], "place_in_all").select(
        (F.col("place_in_all") + last + 1).alias("row_ord"), "category", "state", "city", F.col("name").alias("business_name"),
        tx.clean_address("address").alias("address"), tx.na_if_missing("phone").alias("phone"), F.col("rating").cast("string").alias("star_rating"),
        tx.na_if_missing("website").alias("website"), "profile_url", tx.normalize_image("image_url").alias("business_image_url"),
        F.lit(tx.DIRECTORY_SOURCE).alias("source"))
    ls.write_snapshot(t.prior_directory.unionByName(rows), f"{out}/directory")
    logged = picks.filter(preset_flag(preset_name_col(F.col("category"), "strict"), "logs")).withColumn("selected", F.lit(True))
    ls.write_snapshot(audit_records(logged, rl.rule_arrays(t.screen_rules)), f"{out}/audit")
    return picks.select("category", "city_idx", "rank", "profile_url", "page_id")


def fill_gaps_from_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses for under-filled cities from pages that are already stored, into a fresh output folder."""
    return run_gap_job(Tables(spark, folder), scratch_path(spark, "gaps"))
