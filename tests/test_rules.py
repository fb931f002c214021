"""Screening rules and cleaning expressions on small rows built here (names and addresses are made up)."""

import pytest
from pyspark.sql import functions as F

from harvestry.functions import checks
from harvestry.functions import rules as rl
from harvestry.functions import text as tx

RULES = {
    "allow": ["bike shop", "bicycle"],
    "reject": ["rental", "car"],
    "service": ["repair"],
    "primary_reject": ["gym"],
    "name_keyword": ["motors"],
    "name_suffix": ["inc"],
    "name_hint": ["cycle"],
    "card_hint": ["bike"],
    "suspicious": ["tours"],
}


def _with_rules(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    for kind in rl.RULE_KINDS:
        df = df.withColumn(f"r_{kind}", F.array_sort(F.array(*[F.lit(k) for k in RULES[kind]])))
    return df


@pytest.mark.parametrize("tags, strict, accepted, reason", [
    (None, True, False, "empty"),
    (" , ,", True, False, "empty"),
    ("Gym, Bike Shop", True, False, "gym"),
    ("Gym, Bike Shop", False, True, "bike shop"),
    ("Car Rental, Bike Shop", True, False, "car"),
    ("Bike Rental", True, False, "rental"),
    ("Bicycle Repair", True, True, "bicycle repair"),
    ("Bike", True, True, "bike"),
    ("Repair, Repair Services", True, False, "service"),
    ("Cafe", True, False, "no_match"),
])
def test_classify_tags(spark, tags, strict, accepted, reason):
    df = _with_rules(spark, [(tags, strict)], "tags string, strict boolean")
    ok, why = rl.classify_tags(rl.split_tags("tags"), F.col("strict"))
    row = df.select(ok.alias("ok"), why.alias("why")).first()
    assert (row["ok"], row["why"]) == (accepted, reason)


@pytest.mark.parametrize("name, suffix_rule, rejected, reason", [
    ("Summit Motors", True, True, "motors"),
    ("Spoke Works Inc  ", True, True, "inc"),
    ("Spoke Works Inc", False, False, None),
    ("Incline Cycles", True, False, None),
    (None, True, False, None),
])
def test_name_verdict(spark, name, suffix_rule, rejected, reason):
    df = _with_rules(spark, [(name, suffix_rule)], "name string, suffix boolean")
    bad, why = rl.name_verdict("name", F.col("suffix"))
    row = df.select(bad.alias("bad"), why.alias("why")).first()
    assert (row["bad"], row["why"]) == (rejected, reason)


def test_untagged_verdict_by_preset(spark):
    rows = [("Ridge Cycle Co", "strict"), ("Ridge Cycle Co", "hinted"), ("Ridge Goods", "lenient"),
            ("Ridge Goods", "repair"), (None, "hinted")]
    df = _with_rules(spark, rows, "name string, preset string")
    got = [r[0] for r in df.select(rl.untagged_verdict("name", F.col("preset"))).collect()]
    assert got == [False, True, False, True, False]


@pytest.mark.parametrize("address, city, alias, passes", [
    ("12 Oak St, Portland, OR", "Portland", None, True),
    ("12 Oak St, South Portland, ME", "Portland", None, True),
    ("12 Oak St, Salem, OR", "Portland", None, False),
    ("   ", "Portland", None, True),
    (None, "Portland", None, True),
    ("40 Pine Rd, Saint Paul", "St. Paul", "saint paul", True),
    ("40 Pine Rd, St. Paul", "St. Paul", "saint paul", False),
])
def test_city_check(spark, address, city, alias, passes):
    df = spark.createDataFrame([(address, city, alias)], "address string, city string, alias string")
    assert df.select(checks.city_passes("address", "city", F.col("alias"))).first()[0] is passes


@pytest.mark.parametrize("preset, phone, website, image, missing", [
    ("strict", "503-555-0100", "https://a.example", "https://img.example/a.jpg", []),
    ("strict", "N/A", " ", "https://img.example/default_avatar.png", ["phone", "website", "business_image_url"]),
    ("hinted", "503-555-0100", "https://a.example", "a.jp", ["business_image_url"]),
    ("lenient", "503-555-0100", None, None, ["website"]),
    ("repair", None, None, None, ["phone"]),
])
def test_required_fields(spark, preset, phone, website, image, missing):
    df = spark.createDataFrame([(preset, phone, website, image)],
                               "preset string, phone string, website string, image string")
    got = df.select(checks.missing_fields(F.col("preset"), "phone", "website", "image")).first()[0]
    assert got == missing


@pytest.mark.parametrize("raw, rating", [
    ("4.675", 4.67), ("4.125", 4.12), (" 4.0", 4.0), ("5", 5.0), ("N/A", None), ("new", None), ("", None),
    ("4.5f", None), ("nan", None),
])
def test_rating_rounding(spark, raw, rating):
    got = spark.createDataFrame([(raw,)], "r string").select(tx.normalize_rating("r")).first()[0]
    assert got == rating


@pytest.mark.parametrize("raw, cleaned", [
    ("Open until 9:00 PM 12 Oak St", "12 Oak St"),
    ("closed now opens 10 am  40 Pine Rd", "40 Pine Rd"),
    ("Closed now 40 Amherst Rd", "Closed now 40 Amherst Rd"),
    ("Open until 9 PM", "Salem, Oregon"),
    (None, "Salem, Oregon"),
])
def test_clean_address(spark, raw, cleaned):
    df = spark.createDataFrame([(raw, "Salem", "Oregon")], "a string, city string, state string")
    assert df.select(tx.clean_address("a")).first()[0] == cleaned


@pytest.mark.parametrize("raw, price", [("$24.00", "24.00"), ("1,299.50", "1299.50"), ("$ 7.5", "7.50"),
                                        ("18+", None), ("", None)])
def test_price_parsing(spark, raw, price):
    got = spark.createDataFrame([(raw,)], "p string").select(tx.normalize_price("p")).first()[0]
    assert (None if got is None else str(got)) == price


def test_url_encodings(spark):
    row = spark.createDataFrame([("bike shop, Saint-Lô~*/",)], "v string").select(
        tx.form_encode("v").alias("form"), tx.percent_encode("v").alias("pct")).first()
    assert row["form"] == "bike+shop%2C+Saint-L%C3%B4~%2A%2F"
    assert row["pct"] == "bike%20shop%2C%20Saint-L%C3%B4~%2A%2F"


@pytest.mark.parametrize("raw, url", [
    ("https://i.example/il_340x270.1.jpg", "https://i.example/il_fullxfull.1.jpg"),
    ("https://i.example/a.jpg 1x, https://i.example/b.jpg 2x", "https://i.example/b.jpg"),
    ("https://i.example/default_avatar.png", None),
    ("N/A", None),
    ("a.jp", None),
])
def test_full_size_images(spark, raw, url):
    assert spark.createDataFrame([(raw,)], "i string").select(tx.normalize_image("i")).first()[0] == url
