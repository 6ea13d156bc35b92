"""Near-duplicate vectors by spherical k-means cells and blocked cosine products inside them.

Centres are fitted on a bounded sample; every vector then goes to its nearest centre. Two vectors
at least as similar as the threshold are at most a known distance apart, so a vector is also compared,
as a guest, with each other cell whose border lies within that distance, and no link is missed. Equal
vectors are one unit.

The vectors of a cell are stored in blocks, one row each. Tasks meet every pair of blocks by reading the
stored blocks again, so guests are never copied: what is written grows with the vectors, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_groups import group_edges, whole_groups
from ledgerloom.operators.components import connected_components
from ledgerloom.session import stage_table

THRESHOLD = 0.95
#: Vectors that the centres are fitted on, and vectors per cell aimed at.
SAMPLE, CELL = 20_000, 8_192
#: Most centres: they are compared with every vector and held by every task.
MAX_CENTRES = 4_096
#: Rows of a cell that one task compares with each other.
BLOCK = 8_192
#: Partitions of blocks that meet each other, and blocks in one of them, about.
MEETING = 16


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of a list column at length 1, in double precision."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(lists), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means: unit centres that maximize the summed cosine with the vectors."""
    centres = vectors[np.random.default_rng(5).permutation(len(vectors))[:k]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, vectors)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 0, total / np.maximum(length, 1e-300), centres)
    return np.unique(centres, axis=0)


def guests(vectors: np.ndarray, home: int, cell: int, centres: np.ndarray, threshold: float) -> np.ndarray:
    """Which ``vectors`` of the cell ``home`` are close enough to ``cell`` to have a partner there."""
    reach = np.sqrt(2 - 2 * threshold) + 1e-9
    apart = np.sqrt(max(0.0, 2 - 2 * centres[home] @ centres[cell]))
    return vectors @ (centres[home] - centres[cell]) <= reach * apart + 1e-12


def compare_block(vectors: np.ndarray, copies: np.ndarray, own: np.ndarray, others: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of the ``own`` rows with the ``others``: summed copies per row, and (2, m) pairs that connect them.

    A forest is enough to connect, so m stays below the number of rows however many links there
    are. Rows come in slabs of 512, which keeps the product matrix small.
    """
    count = np.zeros(len(vectors), np.int64)
    root = np.arange(len(vectors))
    pairs = []
    mine, against = np.flatnonzero(own), np.flatnonzero(others)
    for start in range(0, len(mine), 512):
        rows = mine[start : start + 512]
        linked = vectors[rows] @ vectors[against].T >= threshold
        itself = np.flatnonzero(others[rows])
        linked[itself, np.searchsorted(against, rows[itself])] = False
        for i in np.flatnonzero(linked.any(1)):
            near = against[linked[i]]
            count[rows[i]] = copies[near].sum()
            apart = near[root[near] != root[rows[i]]]
            for other, at in zip(*np.unique(root[apart], return_index=True)):
                pairs.append((rows[i], apart[at]))
                root[root == other] = root[rows[i]]
    return count, np.array(pairs, np.int64).reshape(-1, 2).T


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of rows sorted by (cell, at)."""
    for table in whole_groups(batches, ["cell", "at"]):
        edges = group_edges(table, ["cell", "at"])
        for start, stop in zip(edges[:-1], edges[1:]):
            part = table.slice(start, stop - start)
            lists = [pa.array([part[c].to_numpy()]) for c in ("id", "copies")]
            flat = part["vector"].combine_chunks().flatten()
            vectors = pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([part["cell"].combine_chunks()[:1], part["at"].combine_chunks()[:1], *lists, vectors], ["cell", "at", "ids", "copies", "vectors"])


def _links(centres: np.ndarray, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of each pair of blocks: (a, a, copies linked) per vector, and (a, b, 0) for pairs that connect them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)

                def side(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[int, int]]:
                    ids, copies = (row[f"{name}_{c}"].flatten().to_numpy() for c in ("ids", "copies"))
                    flat = row[f"{name}_vectors"].flatten()
                    vectors = unit_vectors(pa.FixedSizeListArray.from_arrays(flat, len(flat) // len(ids)))
                    return ids, copies, vectors, (row[f"{name}_cell"][0].as_py(), row[f"{name}_at"][0].as_py())

                ids, copies, vectors, mine = side("a")
                own = others = np.ones(len(ids), bool)
                if (theirs := side("b"))[3] != mine:
                    near = np.ones(len(theirs[0]), bool)
                    if theirs[3][0] != mine[0]:  # each side keeps only what may have a partner in the other cell
                        near = guests(theirs[2], theirs[3][0], mine[0], centres, threshold)
                        kept = guests(vectors, mine[0], theirs[3][0], centres, threshold)
                        ids, copies, vectors = ids[kept], copies[kept], vectors[kept]
                    own = np.arange(len(ids) + near.sum()) < len(ids)
                    others = ~own
                    ids, copies, vectors = (np.concatenate([x, y[near]]) for x, y in zip((ids, copies, vectors), theirs[:3]))
                count, pairs = compare_block(vectors, copies, own, others, threshold)
                some = np.flatnonzero(count)
                a, b = np.r_[some, pairs[0]], np.r_[some, pairs[1]]
                n = np.r_[count[some], np.zeros(pairs.shape[1], np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(n)], ["a", "b", "n"])

    return run


def near_duplicate_vectors(table: DataFrame, id_col: str, vector_col: str, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """(id, n_links, component_id, kept) for every row: links with cosines of ``threshold`` or more.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id reachable
    by links, and the row with that id is kept. Vectors that are null, empty or zero, or that hold a
    null or a non-finite number, link with nothing. Ids must be unique and not null; all vectors
    have one length. Cells above ``block`` rows are compared block by block in tasks of their own.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where("size(vector) > 0").where(finite & F.exists("vector", lambda x: x != 0))
    keyed = sound.select("id", "vector", F.sha2(F.concat_ws(",", F.transform("vector", lambda x: (x.cast("double") + 0.0).cast("string"))), 256).alias("digest"))
    keyed = stage_table(keyed, "vectors")
    units = keyed.groupBy("digest").agg(F.min("id").alias("unit"), F.count("*").alias("copies"))
    units = stage_table(units, "vector-units")
    distinct = keyed.join(units, (F.col("id") == F.col("unit")) & (keyed["digest"] == units["digest"])).select("id", "vector", "copies")
    distinct = stage_table(distinct, "distinct-vectors")

    n = distinct.count()
    links = "a long, b long, n long"
    if n:
        sample = distinct.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
        centres = fit_centres(unit_vectors(sample["vector"]), min(MAX_CENTRES, -(-n // CELL)))

        vector = distinct.schema["vector"].dataType.simpleString()

        def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    home = (unit_vectors(part["vector"]) @ centres.T).argmax(1)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home.astype(np.int32))], ["id", "vector", "copies", "cell"])

        settled = stage_table(distinct.mapInArrow(settle, f"id long, vector {vector}, copies long, cell int"), "cells")
        sizes = settled.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
        placed = settled.join(F.broadcast(sizes), "cell").withColumn("at", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        placed = placed.select("id", "vector", "copies", "cell", "at").repartition("cell", "at").sortWithinPartitions("cell", "at")
        packed = stage_table(placed.mapInArrow(_pack, f"cell int, at int, ids array<long>, copies array<long>, vectors {vector}"), "vector-blocks")
        blocks = packed.count()
        spread = packed.repartition(max(min(blocks, MEETING), -(-blocks // MEETING)))
        a, b = (spread.select(*[F.col(c).alias(f"{side}_{c}") for c in packed.columns]) for side in "ab")
        found = stage_table(a.hint("shuffle_replicate_nl").crossJoin(b).mapInArrow(_links(centres, threshold), links), "vector-links")
    else:
        found = table.sparkSession.createDataFrame([], links)
    classes = connected_components(found.where("a <> b"), "a", "b").withColumnRenamed("node", "unit")
    counts = found.where("a = b").groupBy(F.col("a").alias("unit")).agg(F.sum("n").alias("n"))
    named = units.join(classes, "unit", "left").join(counts, "unit", "left")
    linked = keyed.select("id", "digest").join(named, "digest").select(
        "id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "unit").alias("component_id")
    )
    out = rows.select("id").join(linked, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
