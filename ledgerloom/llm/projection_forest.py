"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

Trees are fitted on a bounded sample, then every row is sent to its leaf in each tree. A query opens
the trees through one priority queue: the branch whose worst split it clears by most, or misses by
least, comes first, whichever tree it is in. The rows of the leaves reached are scored exactly. How
many rows a query has to see is measured: sampled rows search the sample, and the least share is
taken that finds enough of what comparing all of it finds.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_groups import group_edges, whole_groups
from ledgerloom.session import stage_table

TREES = 8
#: Rows that the trees are fitted on, and those of them that measure how far to search.
SAMPLE, PROBES = 20_000, 200
#: Rows per leaf aimed at; trees stop growing at ``MAX_DEPTH`` levels, which the sample can still fill.
LEAF, MAX_DEPTH = 512, 10
#: Share of the true neighbours that the measured search must find.
RECALL = 0.97
#: Rows and queries of one leaf that one task compares.
ROW_BLOCK, QUERY_BLOCK = 8_192, 1_024


class Forest(NamedTuple):
    """Complete binary trees: a direction and a border per inner node, and the rows per leaf."""

    directions: np.ndarray
    borders: np.ndarray
    sizes: np.ndarray
    share: float

    @property
    def leaves(self) -> int:
        return self.borders.shape[1] + 1


def grow(vectors: np.ndarray, depth: int, trees: int = TREES) -> Forest:
    """Split each node at the median along the line through two random members of it."""
    rng = np.random.default_rng(11)
    inner, width = (1 << depth) - 1, vectors.shape[1]
    directions, borders = np.zeros((trees, inner, width)), np.zeros((trees, inner))
    for tree in range(trees):
        members = [np.arange(len(vectors))]
        for node in range(inner):
            rows = members[node]
            line = rng.normal(size=width)
            if len(rows) > 1:
                one, two = rng.choice(rows, 2, replace=False)
                if (vectors[one] != vectors[two]).any():
                    line = vectors[one] - vectors[two]
            directions[tree, node] = line / np.linalg.norm(line)
            along = vectors[rows] @ directions[tree, node]
            borders[tree, node] = np.median(along) if len(rows) else 0.0
            right = along > borders[tree, node]
            members += [rows[~right], rows[right]]
    return Forest(directions, borders, np.zeros((trees, inner + 1), np.int64), 0.0)


def leaves_of(vectors: np.ndarray, forest: Forest) -> np.ndarray:
    """(rows, trees) leaf numbers, which are unique over all trees."""
    found = np.zeros((len(vectors), len(forest.borders)), np.int32)
    for tree, (directions, borders) in enumerate(zip(forest.directions, forest.borders)):
        node = np.zeros(len(vectors), np.int64)
        while len(node) and node[0] < len(borders):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, directions[node]) > borders[node])
        found[:, tree] = node - len(borders) + tree * forest.leaves
    return found


def visits(query: np.ndarray, forest: Forest) -> Iterator[int]:
    """Leaves in the order in which one queue over all trees reaches them."""
    inner = forest.leaves - 1
    margins = (forest.directions @ query - forest.borders).tolist()
    queue = [(-np.inf, tree, 0) for tree in range(len(margins))]
    while queue:
        missed, tree, node = heapq.heappop(queue)
        while node < inner:  # follow the side that the query is on, and queue the other one
            margin = margins[tree][node]
            right = margin > 0
            heapq.heappush(queue, (max(missed, abs(margin)), tree, 2 * node + 2 - right))
            missed, node = max(missed, -abs(margin)), 2 * node + 1 + right
        yield tree * forest.leaves + node - inner


def leaves_to_search(query: np.ndarray, forest: Forest, least: int) -> list[int]:
    """The first leaves that hold the forest's share of all rows, and ``least`` rows of one tree."""
    sizes, seen, chosen = forest.sizes.ravel(), np.zeros(len(forest.sizes), np.int64), []
    enough = forest.share * forest.sizes[0].sum()
    for leaf in visits(query, forest):
        chosen.append(leaf)
        seen[leaf // forest.leaves] += sizes[leaf]
        if seen.sum() >= enough and seen.max() >= least:
            break
    return chosen


def measured_share(sample: np.ndarray, forest: Forest, k: int, recall: float = RECALL) -> float:
    """Least rows to visit, as a share of all (rows met in two trees count twice), to reach ``recall``."""
    probes = np.arange(min(PROBES, len(sample)))
    if len(sample) <= k + 1:
        return float(len(forest.sizes))
    scores = sample[probes] @ sample.T
    scores[probes, probes] = -np.inf
    nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    leaves = leaves_of(sample, forest)
    sizes = np.bincount(leaves.ravel(), minlength=forest.sizes.size)
    needed = []
    for probe in probes:
        order = np.fromiter(visits(sample[probe], forest), np.int64)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        first = place[leaves[nearest[probe]]].min(axis=1)
        needed.append(np.cumsum(sizes[order])[first])
    return float(np.quantile(np.concatenate(needed), recall)) / len(sample)


def _dense(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length, so the largest inner product is the nearest."""
    return np.c_[vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(1)))] / longest


def score_to_beat(scores: np.ndarray, k: int) -> float:
    """The ``k``-th highest of scores that a search is sure to meet, less what rounding may add."""
    if len(scores) < k:
        return -np.inf
    edge = np.partition(scores, -k)[-k]
    return edge - 1e-9 * (1 + abs(edge))


def best_of_leaf(query: np.ndarray, own: int, floor: float, ids: np.ndarray, rows: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the highest exact scores from ``floor`` up, ties to the smaller id, chosen by ``rough`` scores."""
    others = np.flatnonzero((ids != own) & (rough >= floor))
    if len(others) > k:  # rough scores may be off in the last digits, so near ties are scored too
        others = others[rough[others] >= score_to_beat(rough[others], k)]
    score = (rows[others] * query).sum(axis=1)
    top = np.lexsort((ids[others], -score))[:k]
    return ids[others][top], score[top]


def _rank_leaves(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = ["leaf", "rows", "queries"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            edges = group_edges(table, keys)
            for start, stop in zip(edges[:-1], edges[1:]):
                part = table.slice(start, stop - start)
                asks, ids, floors = (part[name].to_numpy() for name in ("asks", "id", "floor"))
                vectors = _dense(part["vector"].combine_chunks())
                held, rows = ids[~asks], vectors[~asks]
                found = [
                    (own, *best_of_leaf(query, own, floor, held, rows, rough, k))
                    for at in range(0, int(asks.sum()), 128)
                    for own, floor, query, rough in zip(
                        ids[asks][at : at + 128], floors[asks][at : at + 128], vectors[asks][at : at + 128], vectors[asks][at : at + 128] @ rows.T
                    )
                ]
                if found:
                    names = np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(np.int64)
                    columns = [names, np.concatenate([x[1] for x in found]), np.concatenate([x[2] for x in found])]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    return run


def sound_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) without rows whose vector is null or zero or holds a null or non-finite component."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )


def nearest_neighbours(rows: DataFrame, is_query: str, k: int) -> DataFrame:
    """(query_id, rank, id, score): about the ``k`` rows with the largest inner product for each query.

    ``rows`` has unique ids and vectors, as ``sound_vectors`` gives them; ``is_query`` is a SQL
    condition on id. A query never finds itself. Scores are exact; ties go to the smaller id. Every
    query gets ``k`` rows, or all others if there are fewer. A shorter vector counts as filled up with
    zeros. Of equal vectors, only the ``k`` + 1 with the smallest ids can be found, so only those are
    indexed. An empty table gives no rows.
    """
    kind = rows.schema["vector"].dataType.elementType
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    full = F.concat("vector", F.array_repeat(F.lit(0).cast(kind), F.lit(size) - F.size("vector")))
    rows = stage_table(rows.select("id", full.alias("vector")), "vectors")
    copies = Window.partitionBy("vector").orderBy("id")
    indexed = stage_table(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "indexed-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = indexed.agg(F.count("*"), F.sqrt(F.max(square))).first()
    if not count:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")

    drawn = indexed.orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    sampled, sampled_ids = _dense(drawn["vector"].combine_chunks()), drawn["id"].to_numpy()
    sample = _lifted(sampled, longest)
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(count / LEAF)))))
    forest = grow(sample, depth)
    forest = forest._replace(share=measured_share(sample, forest, k))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = leaves_of(_lifted(_dense(batch["vector"]), longest), forest)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaves), pa.list_(pa.int32()))], ["id", "vector", "leaves"])

    placed = f"id long, vector {rows.schema['vector'].dataType.simpleString()}, leaves array<int>"
    held = stage_table(indexed.mapInArrow(index, placed), "indexed-leaves").withColumn("leaf", F.explode("leaves"))
    counts = held.groupBy("leaf").agg(F.count("*").alias("n"))
    sizes = np.zeros(forest.sizes.size, np.int64)
    for leaf, n in counts.toPandas().itertuples(index=False):  # one row per leaf, which the depth bounds
        sizes[leaf] = n
    forest = forest._replace(sizes=sizes.reshape(forest.sizes.shape))
    sampled_leaves = leaves_of(sample, forest)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _dense(batch["vector"])
            lifted = np.c_[vectors, np.zeros(len(vectors))] / np.linalg.norm(vectors, axis=1, keepdims=True)
            chosen = [leaves_to_search(query, forest, k + 1) for query in lifted]
            floors = []  # what sampled rows in these leaves score already, so that leaves need not return less
            for own, query, leaves in zip(batch["id"].to_pylist(), vectors, chosen):
                met = np.isin(sampled_leaves, leaves, kind="table").any(axis=1) & (sampled_ids != own)
                floors.append(score_to_beat(sampled[met] @ query, k))
            columns = [*batch.columns, pa.array(chosen, pa.list_(pa.int32())), pa.array(floors, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "leaves", "floor"])

    asked = stage_table(rows.where(is_query).mapInArrow(route, placed + ", floor double"), "leaves-to-search").withColumn("leaf", F.explode("leaves"))
    blocks = counts.select("leaf", F.ceil(F.col("n") / ROW_BLOCK).cast("int").alias("row_blocks")).join(
        asked.groupBy("leaf").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks")), "leaf"
    )
    blocks = F.broadcast(blocks)  # again one row per leaf

    def dealt(table: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str, asks: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), own_blocks).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)).alias(other)
        return table.join(blocks, "leaf").select("leaf", "id", "vector", "floor", F.lit(asks).alias("asks"), block, every)

    met = dealt(held.withColumn("floor", F.lit(0.0)), "rows", "row_blocks", "queries", "query_blocks", False).unionByName(dealt(asked, "queries", "query_blocks", "rows", "row_blocks", True))
    met = met.repartition("leaf", "rows", "queries").sortWithinPartitions("leaf", "rows", "queries")
    found = met.mapInArrow(_rank_leaves(k), "query_id long, id long, score double")
    # A row met in several trees has one score, so it takes one place and is then kept once.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score").distinct()


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest embeddings, by inner product, of each one whose id is divisible by 20."""
    rows = sound_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return nearest_neighbours(rows, "id % 20 = 0", 20).withColumnRenamed("id", "vec_id")
