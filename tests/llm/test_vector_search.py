"""Hard negatives and neighbour search against comparing all pairs. All vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import projection_forest
from ledgerloom.llm.hard_negatives import bit_planes, hard_negatives, lookup_scores, scaled_vectors, subset_sums
from ledgerloom.llm.projection_forest import nearest_neighbours, sound_vectors

ROWS = "id long, label int, vector array<float>, rank string"
NAN, INF = float("nan"), float("inf")


def vectors(n, width, seed):
    """Clustered vectors with repeated ones and ties among them."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(8, width))[rng.integers(8, size=n)] + rng.normal(size=(n, width)) * 0.6
    rows[n // 2 : n // 2 + n // 5] = rows[0]
    return rows.astype(np.float32)


def table(spark, rows, width):
    odd = [None, [], [NAN] * width, [1.0, None] * (width // 2), [INF] + [0.0] * (width - 1), [0.0] * width, [0.5] * (width - 3)]
    data = [(i, int(i * 7 % 3), [float(x) for x in row], "x") for i, row in enumerate(rows)]
    data += [(1000 + 10 * i, 1, row, "x") for i, row in enumerate(odd)] + [(2000, None, [1.0] * width, None), (None, 1, [1.0] * width, None)]
    return spark.createDataFrame(data, ROWS)


def filled(rows, width):
    return {r.id: np.r_[np.array(r.vector, float), np.zeros(width - len(r.vector))] for r in rows}


def test_lookups_give_exact_inner_products():
    rng = np.random.default_rng(4)
    for width, planes in ((1, 2), (13, 9), (64, 12)):
        a, b = (rng.integers(-(1 << planes - 1), 1 << planes - 1, size=(n, width)) for n in (37, 5))
        assert (lookup_scores(bit_planes(a, planes), subset_sums(b)) == a @ b.T).all()


def test_hard_negatives_match_all_pairs(spark):
    width = 12
    rows = scaled_vectors(table(spark, vectors(150, width, 1), width), "id", "label", "vector", 64)
    held = rows.collect()
    found, label = filled(held, width), {r.id: r.label for r in held}
    assert None not in found and 2000 not in found and 1020 not in found and 1050 in found
    expected = set()
    for anchor in (i for i in found if i % 10 == 0):
        score = {i: int(found[anchor] @ v) for i, v in found.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if label[i] == label[anchor]][:5]:
            p = score[positive]
            near = [i for i in order if label[i] != label[anchor] and 50 * p <= 100 * score[i] <= 95 * p]
            expected |= {(anchor, positive, at + 1, i, p, score[i]) for at, i in enumerate(near[:3])}
    got = [tuple(r) for r in hard_negatives(rows, "id % 10 = 0").collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_tables_without_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([(1, 1, None, None)], ROWS)
    assert not hard_negatives(scaled_vectors(empty, "id", "label", "vector", 64), "id > 0").collect()
    assert not nearest_neighbours(sound_vectors(empty, "id", "vector"), "id > 0", 3).collect()


def neighbours(found, k):
    def near(query):
        score = {i: float((found[query] * v).sum()) for i, v in found.items() if i != query}
        return sorted(score, key=lambda i: (-score[i], i))[:k]

    return near


def test_neighbours_are_exact_where_all_leaves_are_reached(spark):
    """Equal rows are found by smallest id, and few rows give short lists."""
    rows = sound_vectors(table(spark, vectors(60, 10, 2), 10), "id", "vector")
    found = filled(rows.collect(), 10)
    assert 1050 not in found and 1060 in found
    near = neighbours(found, 70)
    got = nearest_neighbours(rows, "id % 4 = 0", 70).groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id"))).alias("list")).collect()
    assert len(got) == sum(i % 4 == 0 for i in found)
    for r in got:
        assert [x.rank for x in r.list] == list(range(1, len(found))) and [x.id for x in r.list] == near(r.query_id)


def test_most_neighbours_are_found_among_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(projection_forest, "LEAF", 64)
    rng = np.random.default_rng(3)
    data = rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + rng.normal(size=(3000, 16)) * 0.5
    data *= rng.uniform(0.2, 3, size=(3000, 1))  # lengths matter to inner products
    rows = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(data)], "id long, vector array<double>")
    got = nearest_neighbours(rows, "id % 30 = 0", 10).toPandas()
    score = data @ data[::30].T
    score[np.arange(0, 3000, 30), np.arange(100)] = -np.inf
    best = np.argsort(-score, axis=0)[:10].T
    assert len(got) == 1000 and np.allclose(got.score, score[got.id, got.query_id // 30])
    assert np.mean([len(set(got.id[got.query_id == 30 * i]) & set(best[i])) / 10 for i in range(100)]) >= 0.9
