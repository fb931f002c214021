"""Linked businesses, tag and search reports, gap filling and change reports on small made-up tables."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from types import SimpleNamespace

import numpy as np

from harvestry import schemas
from harvestry.plans import changes, gaps, linking

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
BIZ = "https://finder.example/biz/"


def captures(spark, rows):
    """Captures of ``page_id, url, kind, html``; later ids were fetched earlier."""
    return spark.createDataFrame([(i, url, kind, "tea_coffee", 1, START - timedelta(hours=i), 200, html) for i, url, kind, html in rows], schemas.CAPTURES)


def test_links_equal_a_plain_search(spark):
    rng = np.random.default_rng(8)
    # Made-up numbers and links; written in several ways, and some that must link nothing.
    phones = ["(614) 555-01%02d", "1-614-555-01%02d", "61455501%02d", "+2 614 555 01%02d", "N/A", " ", None]
    urls = [" https://finder.example/biz/%d?x", "https://finder.example/biz/%d ", "https://finder.example/BIZ/%d", "N/A", "?a", None]
    fill = lambda form, n: form % n if form and "%" in form else form
    rows = [(i, "abc"[i % 3], fill(urls[rng.integers(6)], rng.integers(30)), fill(phones[rng.integers(7)], rng.integers(30))) for i in range(120)]
    directory = spark.createDataFrame([(i, c, *[None] * 4, phone, None, None, url, None, None) for i, c, url, phone in rows[:80]], schemas.PRIOR_DIRECTORY)
    rejected = spark.createDataFrame([(i - 80, c, *[None] * 4, phone, *[None] * 3, url, None, None) for i, c, url, phone in rows[80:]], schemas.PRIOR_REJECTED)

    def keys(url, phone):
        url = (url or "").strip().split("?")[0]
        digits = "".join(c for c in phone or "" if c.isdigit())
        digits = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
        return {x for x in (url, digits if len(digits) == 10 else "") if x not in ("", "N/A")}

    found = [keys(url, phone) for _, _, url, phone in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            label[a] = min(label[b] for b in range(len(rows)) if a == b or found[a] & found[b])
    name = lambda i: f"directory-{i}" if i < 80 else f"rejected-{i - 80}"
    expected = {name(i): (name(label[i]), label.count(label[i]), len({c for (_, c, _, _), at in zip(rows, label) if at == label[i]})) for i in range(len(rows))}
    got = linking.link_entries(directory, rejected).collect()
    assert {f"{r['dataset']}-{r['entry_id']}": (r["business"], r["entries"], r["categories"]) for r in got} == expected
    assert len(got) == 120 and max(r["entries"] for r in got) > 4
    assert linking.link_entries(directory.limit(0), rejected.limit(0)).isEmpty()


RULES = [("tea_coffee", " Allow", "TEA rooms "), ("tea_coffee", "allow", " "), ("tea_coffee", "reject", "motor"), ("tea_coffee", "service", "food")]


def detail(name, place="Alder, OH", tags="Tea Rooms", extra="", phone="(614) 555-0100"):
    """A made-up detail page with everything that a directory row needs."""
    data = f'{{"@type": "LocalBusiness", "name": "{name}", "address": {{"streetAddress": "1 Elm St, {place}"}}, "additionalType": "{tags}"}}'
    return (f'<meta property="og:image" content="https://img.example/{name}.jpg"><script type="application/ld+json">{data}</script>'
            f'<p>{phone}</p><a href="/redir?url=https%3A%2F%2F{name}.example">{name}.example</a><p>{extra}</p>')


def test_gaps_take_captured_businesses_once(spark, tmp_path):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    stored = [(i, "tea_coffee", "Ohio", city, *[None] * 5, url, None, "finder.example") for i, city, url in
              [(0, "Alder", BIZ + "known?x"), (4, "Alder", None), (5, "Birch", None), (6, "Birch", None), (7, "Birch", None)]]
    t = SimpleNamespace(
        spark=spark, geo_cities=frame([(i, "Ohio", "OH", city, 0, i, None) for i, city in enumerate(["Alder", "Birch", "Cedar"])], schemas.GEO_CITIES),
        city_exceptions=frame([("CEDAR", "alder", None)], schemas.CITY_EXCEPTIONS), search_terms=frame([("tea_coffee", 0, "tea")], schemas.SEARCH_TERMS),
        screen_rules=frame(RULES, schemas.SCREEN_RULES), prior_directory=frame(stored, schemas.PRIOR_DIRECTORY),
        prior_rejected=frame([(0, "tea_coffee", *[None] * 8, BIZ + "rejected", None, None)], schemas.PRIOR_REJECTED))
    t.captures = captures(spark, [(i, BIZ + name, "detail", page) for i, (name, page) in enumerate([
        ("late", detail("late")), ("twice?a", detail("twice")), ("early", detail("early", "ALDER, ohio")), ("twice?b", detail("twice")), ("known", detail("known")),
        ("rejected", detail("rejected")), ("shut", detail("shut", extra="This business has permanently closed")), ("motor", detail("motor", tags="Motor")),
        ("mute", detail("mute", phone="6145550100")), ("full", detail("full", "Birch, OH")), ("far", detail("far", "Alder, TX"))])])
    got = gaps.run_gap_job(t, str(tmp_path / "once"))
    # Alder lacks one business and picks first; Cedar, whose addresses say Alder, takes the rest.
    assert sorted((r["city_idx"], r["rank"], r["profile_url"][len(BIZ):], r["page_id"]) for r in got.collect()) == [
        (0, 0, "twice", 3), (2, 0, "early", 2), (2, 1, "late", 0)]
    rows = spark.read.parquet(str(tmp_path / "once" / "directory"))
    assert [(r["row_ord"], r["business_name"], r["city"], r["phone"], r["website"]) for r in rows.filter("row_ord > 7").orderBy("row_ord").collect()] == [
        (8, "twice", "Alder", "(614) 555-0100", "twice.example"), (9, "early", "Cedar", "(614) 555-0100", "early.example"), (10, "late", "Cedar", "(614) 555-0100", "late.example")]
    assert spark.read.parquet(str(tmp_path / "once" / "audit")).isEmpty()
    t.prior_directory = rows
    assert gaps.run_gap_job(t, str(tmp_path / "twice")).isEmpty()


def test_changes_name_what_differs(spark):
    names = "category string, row_ord long, product_url string, item_description string, price string, star_rating string"
    old = [("a", 1, " u1?x", "Cup ", "$1,000", "4.50"), ("a", 2, "u2", "Cup", "5", "N/A"), ("a", 3, "u2", "Mug", "9", None), ("a", 4, "gone", "Cup", "5", None),
           ("a", 5, None, "Cup", "5", None), ("b", 6, "u1", "Cup", "5", None)]
    new = [("a", 7, "u1", "Cup", "1000.00", "4.5"), ("a", 8, "u2", "Bowl", "6", " "), ("a", 9, "U1", None, None, None)]
    facts = [changes.product_facts(spark.createDataFrame(rows, names), "row_ord") for rows in (old, new)]
    got = {r["url"]: tuple(r)[3:] for r in changes.compare("marketplace", *facts).collect()}
    assert got == {"u1": ("same", [], Decimal(1000), Decimal(1000)), "u2": ("changed", ["item_description", "price"], Decimal(5), Decimal(6)),
                   "gone": ("removed", [], Decimal(5), None), "U1": ("added", [], None, None)}
