"""Positions within large groups and keep-first dedup do not depend on how rows are partitioned."""

import random

import pytest
from harvestry.operators.ordinal import rank_within, sequence_within


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_sequence_within_is_independent_of_partitioning(spark, partitions):
    rnd = random.Random(7)
    # One hot category holds most rows, as a skewed input would.
    rows = [("hot" if rnd.random() < 0.8 else f"c{rnd.randint(0, 3)}", rnd.randint(0, 20), i) for i in range(400)]
    df = spark.createDataFrame(rows, "category string, score int, row_ord long").repartition(5)
    got = sequence_within(df, ["category"], ["score", "row_ord"], "pos", partitions=partitions)
    result = {r["row_ord"]: r["pos"] for r in got.collect()}
    expected = {}
    for cat in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == cat), key=lambda r: (r[1], r[2]))):
            expected[r[2]] = pos
    assert result == expected


def test_rank_within_keeps_the_first_n(spark):
    rows = [("a", 3), ("a", 1), ("a", 2), ("b", 5)]
    got = rank_within(spark.createDataFrame(rows, "k string, o int"), ["k"], ["o"], "rank", limit=2)
    assert sorted((r["k"], r["o"], r["rank"]) for r in got.collect()) == [("a", 1, 0), ("a", 2, 1), ("b", 5, 0)]


def test_positions_are_exact_with_wide_rows_from_several_files(spark, tmp_path):
    rnd = random.Random(11)
    rows = [(f"c{rnd.randint(0, 2)}", i, f"invented text {i} " * 5) for i in range(20_000)]
    rnd.shuffle(rows)
    spark.createDataFrame(rows, "category string, row_ord long, note string").repartition(6).write.parquet(str(tmp_path / "rows"))
    got = sequence_within(spark.read.parquet(str(tmp_path / "rows")), ["category"], ["row_ord"], "pos").collect()
    for category in {r[0] for r in rows}:
        own = sorted((r["row_ord"], r["pos"]) for r in got if r["category"] == category)
        assert [pos for _, pos in own] == list(range(len(own)))
