"""Commits during a run, and what a full run merges and publishes."""

from datetime import datetime, timezone

import pytest

from harvestry import schemas
from harvestry.operators import pages as pg
from harvestry.plans.refresh import merge_fresh, publishable, run_refresh
from harvestry.session import reuse, scratch_path


def site_row(category, ord, city, name, url, source="finder.example"):
    return (category, ord, "Ohio", city, name, "1 Elm St", "N/A", 4.5, "N/A", url, None, source)


def test_sellers_come_first_and_keep_one_city_where_the_preset_dedups(spark):
    # Invented sellers and businesses.
    shop = "https://market.example/shop/Clay"
    sellers = [site_row(category, ord, city, "Clay", shop, "market.example")
               for category in ("pottery_ceramics", "tea_coffee") for ord, city in enumerate(["Birch", "Alder"])]
    sites = [site_row("pottery_ceramics", 0, "Alder", "Kiln", "https://finder.example/biz/kiln"),
             site_row("tea_coffee", 0, "Alder", "Leaf", "https://finder.example/biz/leaf")]
    merged = merge_fresh(spark.createDataFrame(sellers, schemas.DIRECTORY), spark.createDataFrame(sites, schemas.DIRECTORY))
    got = sorted((r["category"], r["ord"], r["city"], r["business_name"], r["star_rating"]) for r in merged.collect())
    assert got == [("pottery_ceramics", 0, "Alder", "Kiln", 4.5), ("pottery_ceramics", 1, "Birch", "Clay", 4.5),
                   ("tea_coffee", 0, "Alder", "Clay", 4.5), ("tea_coffee", 1, "Alder", "Leaf", 4.5), ("tea_coffee", 2, "Birch", "Clay", 4.5)]
    published = publishable(merged, spark.createDataFrame([], schemas.MARKETPLACE))
    assert {(r["dataset"], r["price"]) for r in published.collect()} == {("directory", None)}


def test_empty_tables_are_merged_and_published(spark):
    nothing = spark.createDataFrame([], schemas.DIRECTORY)
    assert publishable(merge_fresh(nothing, nothing), spark.createDataFrame([], schemas.MARKETPLACE)).count() == 0


def test_a_full_run_chooses_captures_once(spark, sf0001, monkeypatch):
    choose, calls = pg.choose_captures, []
    monkeypatch.setattr(pg, "choose_captures", lambda captures: (calls.append(captures), choose(captures))[1])
    assert run_refresh(spark, sf0001, scratch_path(spark, "once")).count() > 0
    assert len(calls) == 1


def test_a_kept_choice_gives_the_same_pages(spark):
    at = datetime(2026, 3, 1, tzinfo=timezone.utc)
    # Made-up captures: a URL fetched twice, a challenge page, a page without html and one stored twice.
    rows = [(1, "https://market.example/a", "shop", "", 1, at, 200, "<p>late</p>"), (2, "https://market.example/a", "shop", "", 0, at, 200, "<p>void</p>"),
            (3, "https://finder.example/b", "detail", "", 1, at, 200, "Suspicious traffic detected"), (4, "https://finder.example/c", "detail", "", 1, at, 200, None),
            *[(5, "https://finder.example/d", "detail", "", 2, at, 200, "")] * 2]
    captures = spark.createDataFrame(rows, schemas.CAPTURES)
    choice = reuse(pg.choose_captures(captures))
    wanted = spark.createDataFrame([("https://finder.example/d",), ("https://finder.example/d",), (None,)], "url string")
    for narrowed in ({}, {"usable_only": True}, {"kinds": ("shop",)}, {"urls": wanted}):
        kept, fresh = (sorted(map(repr, pg.scan_pages(captures, choice=c, **narrowed).collect())) for c in (choice, None))
        assert kept == fresh and kept
