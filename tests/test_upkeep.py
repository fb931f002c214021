"""Price histories, rechecks, review decisions, routing and crawl plans on small made-up tables."""

from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions import checks
from harvestry.operators import pages as pg
from harvestry.operators.runs import number_runs
from harvestry.plans import prices, review
from harvestry.session import scratch_path
from harvestry.streaming import ingest

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
BLOCKED = "<p>Suspicious traffic detected</p>"


def captures(spark, rows):
    """Captures of ``page_id, url, kind, hours, html``, stored in another order than fetched."""
    filled = [(i, url, kind, "tea_coffee", 1, START + timedelta(hours=hours), 200, html) for i, url, kind, hours, html in rows]
    return spark.createDataFrame(filled[::-1], schemas.CAPTURES)


def card(listing, price):
    return (f'<div data-listing-id="{listing}"><a class="listing-link" href="/listing/{listing}?x=1">a</a>'
            f'<h3>Cup {listing}</h3><span class="currency-value">{price}</span></div>')


def test_runs_of_long_histories_equal_a_plain_walk(spark):
    rng = np.random.default_rng(3)
    rows = [("hot" if i % 3 else "cold", i, int(rng.integers(2)) if i % 40 else 7) for i in range(1500)]
    got = number_runs(spark.createDataFrame(rows, "key string, place int, value int").repartition(6), ["key"], ["place"], "value").collect()
    expected = set()
    for key in ("hot", "cold"):
        run, last, before = 0, None, None
        for _, place, value in (r for r in rows if r[0] == key):
            changed = last is not None and value != last
            run += changed
            expected.add((key, place, value, run, last if changed else None))
            last = value
    assert {(r["key"], r["place"], r["value"], r["run"], r["before"]) for r in got} == expected


def test_price_periods(spark):
    one, two = "https://market.example/c/a", "https://market.example/c/b"
    pages = captures(spark, [
        (1, one, "category", 0, card(5, "10.00") + card(5, "99.00") + card(6, "3")),
        (2, one, "category", 5, card(5, "$10") + card(6, "new")),
        (3, two, "category", 6, card(5, "12.50")),
        (4, two, "category", 6, card(5, "12.50")),
        (5, one, "category", 9, card(5, "10")),
        (6, one, "listing", 9, card(5, "77")),
        (7, one, "category", 10, "<p>Please confirm you are a person</p>" + card(5, "88")),
        (8, one, "category", 11, None),
    ])
    got = sorted((r["product_url"][-1], r["period"], float(r["price"]), (r["first_seen"] - r["last_seen"]).seconds, r["sightings"],
                  r["change"] and float(r["change"])) for r in prices.price_periods(prices.price_sightings(pages)).collect())
    assert got == [("5", 0, 10.0, 24 * 3600 - 5 * 3600, 2, None), ("5", 1, 12.5, 0, 2, 2.5), ("5", 2, 10.0, 0, 1, -2.5), ("6", 0, 3.0, 0, 1, None)]


def detail(address, tags, banner=""):
    data = f'{{"@type": "LocalBusiness", "address": {{"streetAddress": "{address}"}}, "additionalType": {tags}}}'
    return f'<script type="application/ld+json">{data}</script><p>{banner}</p>'


def test_recheck_gives_each_verdict_by_the_newest_capture(spark):
    url = "https://finder.example/biz/"
    good = detail("1 Elm St, ALDER", '["Tea Rooms"]')
    pages = captures(spark, [
        (1, url + "ok", "detail", 0, detail("1 Elm St, Birch", '["Motor"]', "This business has permanently closed")),
        (2, url + "ok", "detail", 5, good), (3, url + "ok", "detail", 9, BLOCKED),
        (4, url + "closed", "detail", 1, detail("1 Elm St, Birch", "[]", "This business has permanently CLOSED")),
        (5, url + "moved", "detail", 1, detail("1 Elm St, Birch", '["Motor"]')),
        (6, url + "trade", "detail", 1, detail("1 Elm St, Alder", '["Motor"]')),
        (7, url + "bare", "detail", 1, "<p>nothing</p>"), (8, url + "blocked", "detail", 1, BLOCKED),
        (9, url + "ok", "detail", 5, good),
    ])
    stored = [("ok", "Alder"), ("ok?hrid=1", "Alder"), ("closed", "Alder"), ("moved", "Alder"), ("moved", None), ("trade", "Alder"),
              ("bare", "Alder"), ("blocked", "Alder"), ("never", "Alder"), (None, "Alder")]
    rows = [(i, category, "Ohio", city, "x", None, None, None, None, name and url + name, None, "finder.example")
            for category, start in (("tea_coffee", 0), ("unruled", 100)) for i, (name, city) in enumerate(stored, start)]
    rules = spark.createDataFrame([("tea_coffee", " Allow", "TEA rooms "), ("unruled", "reject", "motor")], schemas.SCREEN_RULES)
    nowhere = spark.createDataFrame([], schemas.CITY_EXCEPTIONS)
    got = {r["row_ord"]: (r["page_id"], r["verdict"]) for r in
           review.recheck_rows(spark.createDataFrame(rows, schemas.PRIOR_DIRECTORY), pages, nowhere, rules).collect()}
    assert [got[i] for i in range(10)] == [
        (9, "ok"), (9, "ok"), (4, "closed"), (5, "moved"), (5, "recategorised"), (6, "recategorised"), (7, "ok"),
        (None, "unchecked"), (None, "unchecked"), (None, "unchecked")]
    assert [got[100 + i][1] for i in (4, 5)] == ["ok", "ok"]


def test_decisions_move_rows_once(spark, tmp_path):
    url = "https://finder.example/biz/"
    rows = [(i, "tea_coffee", "Ohio", city, f"n{i}", "1 Elm St", "555", "4.0", "w", link, "img", source) for i, city, link, source in [
        (3, "Alder", url + "a?x=1", " Finder.example"), (5, "Birch", url + "b", "finder.example"), (8, "Alder", url + "a", "finder.example"),
        (9, "Cedar", url + "a", "market.example"), (11, "Cedar", url + "c", "finder.example"), (12, "Cedar", None, "finder.example")]]
    decisions = [("tea_coffee", url + name, word, START + timedelta(hours=hours)) for name, word, hours in [
        ("a", "keep", 0), ("a?y", " WRONG", 1), ("a", "unsure", 2), ("b", "wrong", 1), ("b", "Keep", 1), ("c", "wrong", 1), ("c", "keep", 2)]]
    decisions = spark.createDataFrame(decisions * 2, schemas.REVIEW_DECISIONS)
    rejected = spark.createDataFrame([(7, *["old"] * 12)], schemas.PRIOR_REJECTED)
    progress = spark.createDataFrame([("tea_coffee", stage, "OHIO ", city, None, START) for stage, city in
                                      [("directory", "alder"), ("directory", "Birch"), ("marketplace", "Alder")]], schemas.PROGRESS)
    tables = [spark.createDataFrame(rows, schemas.PRIOR_DIRECTORY), decisions, rejected, progress]
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    for _ in range(2):
        got = {r["row_ord"]: (r["moved"], r["ord"], r["rejected_from"]) for r in review.run_review_job(*tables, once).collect()}
        assert got == {3: (True, None, "tea_coffee"), 8: (True, None, "tea_coffee"), 5: (False, 0, None), 9: (False, 1, None),
                       11: (False, 2, None), 12: (False, 3, None)}
        written = {name: spark.read.parquet(f"{once}/{name}") for name in ("directory", "rejected", "progress", "recapture")}
        assert sorted(r["row_ord"] for r in written["directory"].collect()) == [5, 9, 11, 12]
        assert sorted((r["reject_id"], r["name"], r["rating"]) for r in written["rejected"].collect()) == [(7, "old", "old"), (8, "n3", "4.0"), (9, "n8", "4.0")]
        assert sorted((r["stage"], r["city"]) for r in written["progress"].collect()) == [("directory", "Birch"), ("marketplace", "Alder")]
        assert [tuple(r) for r in written["recapture"].collect()] == [("tea_coffee", "Ohio", "Alder")]
    again = review.run_review_job(written["directory"], decisions, written["rejected"], written["progress"], twice)
    assert not again.filter("moved").count() and spark.read.parquet(f"{twice}/rejected").count() == 3


def test_routes_follow_most_tags(spark):
    rules = spark.createDataFrame([("a", "ALLOW ", "Tea"), ("a", "allow", "tea"), ("a", "allow", " "), ("b", "allow", "green tea shops"),
                                   ("b", "allow", "cups"), ("c", "reject", "cups"), ("gone", "allow", "cups")], schemas.SCREEN_RULES)
    categories = spark.createDataFrame([("a", "A", 2), ("b", "B", 1), ("c", "C", 0)], schemas.CATEGORIES)
    tags = ["Tea shops, cups", "TEA SHOPS", "tea house, Tea  house,tea bar", "x", None, ",", "cups", "tea house"]
    rows = [(i, "b" if i == 6 else "c" if i < 7 else "a", *[None] * 3, text, *[None] * 7) for i, text in enumerate(tags)]
    got = review.route_rows(spark.createDataFrame(rows, schemas.PRIOR_REJECTED), categories, rules).collect()
    assert {r["reject_id"]: (r["target"], r["matches"]) for r in got} == {
        0: ("b", 2), 1: ("b", 1), 2: ("a", 3), 3: (None, 0), 4: (None, 0), 5: (None, 0), 6: (None, 0), 7: (None, 0)}


def test_a_url_has_the_kind_of_its_first_capture(spark):
    url = "https://market.example/x"
    both = captures(spark, [(1, url, "listing", 5, None), (2, url, "shop", 0, "<p>page</p>")])
    assert pg.scan_pages(both, kinds=("shop",)).count() == 0
    assert [(r["page_id"], r["html"]) for r in pg.scan_pages(both, kinds=("listing",)).collect()] == [(2, "<p>page</p>")]


def test_batches_of_captures_are_read_once_and_give_one_page_a_url(spark):
    shop, detail = "https://market.example/x", "https://finder.example/biz/y"
    # Made-up captures: an older one that arrives late, one that arrives twice, a page never usable and one without a URL.
    batches = [[(1, shop, "shop", 5, "late"), (2, detail, "detail", 0, BLOCKED)], [(3, shop, "listing", 1, "early"), (4, None, "shop", 0, "lost")],
               [(3, shop, "listing", 1, "early"), (5, detail, "detail", 1, None)]]
    out = scratch_path(spark, "batches")
    for number, rows in enumerate(batches):
        ingest.batch_candidates(captures(spark, rows)).write.parquet(f"{out}/candidates/batch_id={number}")
    pages = ingest.compact(spark, out)
    got = {r["url"]: (r["kind"], r["page_id"], r["html"], r["usable"]) for r in pages.collect()}
    assert got == {shop: ("shop", 3, "early", True), detail: ("detail", None, None, False), None: ("shop", 4, None, True)}
    assert pages.count() == 3
    plan = ingest.compact(spark, out)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_letters_are_lowered_one_by_one(spark):
    rows = spark.createDataFrame([("1 ΑΣΤΥ 5", "ΑΣ"), ("x İzmir", "izmir"), ("Birch", "Alder"), (" ", "Alder")], "address string, city string")
    none = spark.createDataFrame([("Alder", None, None)], schemas.CITY_EXCEPTIONS)
    got = checks.with_alias(rows, checks.city_aliases(none)).select("city", checks.city_passes("address", "city", F.col("address_alias")).alias("ok")).collect()
    assert [r["ok"] for r in got] == [True, True, False, True]
