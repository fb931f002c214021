"""Replacements reach misplaced rows of cities whose state or name is missing, and no other rows."""

from harvestry.operators.replace import replace_in_place


def test_missing_city_keys_match(spark):
    rows = spark.createDataFrame([(1, "s", "c", "a"), (2, None, "c", "b"), (3, None, None, "d"), (4, "s", "c", "e")],
                                 "row_ord long, state string, city string, business_name string")
    misplaced = rows.where("row_ord < 4").selectExpr("row_ord", "state", "city", "0 slot")
    new = misplaced.where("row_ord > 1").selectExpr("state", "city", "slot", "'new' business_name")
    got = replace_in_place(rows, misplaced, new, ["business_name"], ["state", "city"]).orderBy("row_ord").collect()
    assert [(r["business_name"], r["replaced"]) for r in got] == [("a", False), ("new", True), ("new", True), ("e", False)]
