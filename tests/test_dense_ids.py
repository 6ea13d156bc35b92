"""Dense ids and arrival ids against a brute-force numbering, at several bucket counts."""

import random

import pytest

from ledgerloom.operators.keys import arrival_ids, dense_ids, key_map


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_dense_ids_follow_sort_order(spark, buckets):
    random.seed(buckets)
    values = list({(random.choice("abcÄé"), random.randint(0, 50)) for _ in range(300)})
    df = spark.createDataFrame(values, "k string, n int").repartition(5)
    got = sorted((r.id, r.k, r.n) for r in dense_ids(df, ["k", "n"], "id", buckets).collect())
    want = [(i + 1, k, n) for i, (k, n) in enumerate(sorted(values, key=lambda t: (t[0].encode(), t[1])))]
    assert got == want


@pytest.mark.parametrize("buckets", [1, 4])
def test_arrival_ids_are_prefix_sums(spark, buckets):
    random.seed(7)
    rows = [(f"f{f}", line, random.randint(0, 5)) for f in range(3) for line in range(1, 40)]
    df = spark.createDataFrame(rows, "file string, line long, w int").repartition(4)
    got = {(r.file, r.line): r.start for r in arrival_ids(df, ["file", "line"], "w", "start", buckets).collect()}
    running = 1
    for file, line, w in sorted(rows):
        assert got[(file, line)] == running
        running += w


def test_key_map_keeps_highest_id(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "id long, k string")
    assert sorted(tuple(r) for r in key_map(df, "k", "id").collect()) == [("a", 3), ("b", 2)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert dense_ids(df, ["k"], "id").count() == 0
