"""Exact top-k search by inner product with MaxScore, over postings dealt into shards.

Every dimension is a term. A term's postings hold the rows whose value differs from the one that is
worst for the query's sign, so each contribution is zero or more and has an upper bound. For a
query, terms are taken by falling bound until the rest together could not lift a row into the
current top k. Those essential terms are scored for all rows of a block; the others are probed only
for rows that can still compete. Each shard keeps its own top k and the shards are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_groups import group_edges, whole_groups
from ledgerloom.session import stage_table

SHARD = 8_192
QUERY_BLOCK = 1_024
#: Rows scored between two looks at the k-th best score.
STEP = 1_024
#: Terms probed at once.
PROBE = 8


def max_score(query: np.ndarray, values: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of ``values`` with the highest inner products, ties to the smaller id, without the row ``own``.

    ``values`` is (terms, rows) with ids rising; ``low`` and ``high`` bound each term's values.
    """
    worst = np.where(query > 0, low, high)
    bound = query * (np.where(query > 0, high, low) - worst)
    order = np.argsort(-bound, kind="stable")
    rest = np.r_[np.cumsum(bound[order][::-1])[::-1], 0]  # what the terms from each on can still add
    base = int(query @ worst)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, values.shape[1], STEP):
        stop = min(start + STEP, values.shape[1])
        floor = best[k - 1] if len(best) >= k else None
        essential = len(order) if floor is None else int(np.argmax(rest + base <= floor))
        terms = order[:essential]
        score = base + (query[terms] @ values[terms, start:stop] - query[terms] @ worst[terms])
        alive = np.arange(start, stop)
        at = essential
        while True:
            if floor is not None:  # a later row loses ties, for ids rise
                compete = score + rest[at] > floor
                alive, score = alive[compete], score[compete]
            if at == len(order) or not len(alive):
                break
            terms = order[at : at + PROBE]
            score = score + query[terms] @ (values[np.ix_(terms, alive)] - worst[terms, None])
            at += len(terms)
        others = ids[alive] != own
        best_ids, best = np.r_[best_ids, ids[alive][others]], np.r_[best, score[others].astype(np.int64)]
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["shard", "queries"]):
            edges = group_edges(table, ["shard", "queries"])
            for start, stop in zip(edges[:-1], edges[1:]):
                part = table.slice(start, stop - start)
                asks, ids = part["is_query"].to_numpy(), part["id"].to_numpy()
                rows = part["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(float)
                order = np.argsort(ids[~asks], kind="stable")
                held, values = ids[~asks][order], np.ascontiguousarray(rows[~asks][order].T)
                if not len(held):
                    continue
                low, high = values.min(1), values.max(1)
                out = [(query_id, *max_score(query, values, held, low, high, k, query_id)) for query_id, query in zip(ids[asks], rows[asks])]
                if out:
                    query_ids = np.repeat([x[0] for x in out], [len(x[1]) for x in out])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids), pa.array(np.concatenate([x[1] for x in out])), pa.array(np.concatenate([x[2] for x in out]))],
                        ["query_id", "id", "score"],
                    )

    return run


def search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the highest inner product for each query.

    Both tables have id and vector, an array of whole numbers below 2**20 of one length. A query
    never finds the row with its own id. Ties go to the smaller id. Shards hold about 8,192 rows
    and meet the queries in blocks of about 1,024, so no task holds all of either.
    """
    shards = max(1, -(-rows.count() // SHARD))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    held = rows.select("id", "vector", F.lit(False).alias("is_query"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    asked = queries.select("id", "vector", F.lit(True).alias("is_query"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("queries"))
    met = held.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).unionByName(
        asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    found = met.repartition("shard", "queries").sortWithinPartitions("shard", "queries").mapInArrow(_search(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_number_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector) with each component x as floor(scale * x).

    Rows whose vector is null or empty, or holds a null or a non-finite component, are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.size(vector) > 0).where(sound).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector")
    )


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product of 64ths, of each one whose id is divisible by 20."""
    vectors = stage_table(whole_number_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding", 64), "vectors")
    found = search(vectors, vectors.where("id % 20 = 0"), 20)
    return found.withColumnRenamed("id", "vec_id")
