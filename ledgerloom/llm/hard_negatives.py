"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Scores are exact integer inner products by the method of Four Russians. A row's components are
stored as bit planes, eight dimensions to a byte. Every anchor gets a table of the 256 subset sums of
each group of eight components, so one byte of a plane looks up eight products at once, and
shifting and adding the planes gives the whole score. Rows are dealt into shards that meet the
anchors in blocks, first to find each anchor's positives, then the negatives within reach of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_groups import group_edges, whole_groups
from ledgerloom.session import stage_table

SHARD, ANCHOR_BLOCK = 8_192, 1_024
#: Anchors and rows scored at a time, so that tables and sums stay in the processor's cache.
TABLE, STEP = 128, 1_024


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """(rows, planes, groups) bytes of whole numbers in two's complement, lowest plane first."""
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    bits = np.stack([padded >> plane & 1 for plane in range(planes)], axis=1)
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): for each group of eight components, the sum over every subset of it."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    tables = np.zeros((padded.shape[1] // 8, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        half = 1 << bit
        tables[:, half : 2 * half] = tables[:, :half] + padded[:, bit::8].T[:, None]
    return tables


def lookup_scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """(rows, anchors) inner products, from the highest plane down; the highest one holds the signs."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    for plane in reversed(range(planes.shape[1])):
        total *= 2
        for group, table in enumerate(tables):
            total += table[planes[:, plane, group]]
        if plane == planes.shape[1] - 1:
            total *= -1
    return total


def _score_blocks(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """(anchors, scores of all rows with them) for a few anchors at a time."""
    vectors = np.stack(anchors["vector"].to_numpy())
    size = -(-vectors.shape[1] // 8)
    planes = np.frombuffer(b"".join(rows["planes"].to_pylist()), np.uint8).reshape(rows.num_rows, -1, size)
    largest = int(np.abs(vectors).sum(1).max(initial=0)) << planes.shape[1]
    vectors = vectors.astype(np.int32 if largest < 1 << 31 else np.int64)
    for start in range(0, len(vectors), TABLE):
        tables = subset_sums(vectors[start : start + TABLE])
        parts = [lookup_scores(planes[at : at + STEP], tables) for at in range(0, len(planes), STEP)]
        yield slice(start, min(start + TABLE, len(vectors))), np.concatenate(parts)


def _positives(count: int) -> Callable[[pa.Table, pa.Table], Iterator[tuple]]:
    def find(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple]:
        labels, marks = rows["label"].to_numpy(), anchors["label"].to_numpy()
        for label in np.unique(marks):
            peers, asked = rows.filter(pa.array(labels == label)), anchors.filter(pa.array(marks == label))
            if not peers.num_rows:
                continue
            ids, names = peers["id"].to_numpy(), asked["id"].to_numpy()
            for part, scores in _score_blocks(peers, asked):
                for anchor, score in zip(names[part], scores.T):
                    others = np.flatnonzero(ids != anchor)
                    if len(others) > count:  # all that reach the last place; ties are settled below
                        edge = np.partition(score[others], -count)[-count]
                        others = others[score[others] >= edge]
                    others = others[np.lexsort((ids[others], -score[others]))][:count]
                    yield np.full(len(others), anchor), ids[others], score[others]

    return find


def _negatives(count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], Iterator[tuple]]:
    def find(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple]:
        rows = rows.take(pa.array(np.argsort(-rows["id"].to_numpy())))
        ids, labels, marks, names = rows["id"].to_numpy(), rows["label"].to_numpy(), anchors["label"].to_numpy(), anchors["id"].to_numpy()
        positives, n = anchors["positives"].to_pylist(), len(ids)
        for part, scores in _score_blocks(rows, anchors):
            for at, score in zip(range(part.start, part.stop), scores.T):
                other = np.flatnonzero(labels != marks[at])
                ranked = np.sort(score[other].astype(np.int64) * n + other)  # rising; smaller ids last among equals
                for positive in positives[at]:
                    least, most = -(-low * positive["score"] // 100), high * positive["score"] // 100
                    first, last = np.searchsorted(ranked, [least * n, (most + 1) * n])
                    found = ranked[max(first, last - count) : last][::-1]
                    if len(found):
                        m = len(found)
                        yield (np.full(m, names[at]), np.full(m, positive["id"]), np.full(m, positive["score"]), ids[found % n], found // n)

    return find


def _meet(rows: DataFrame, anchors: DataFrame, find: Callable[[pa.Table, pa.Table], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``find`` on every shard of ``rows`` with every block of ``anchors``."""
    shards, blocks = max(1, -(-rows.count() // SHARD)), max(1, -(-anchors.count() // ANCHOR_BLOCK))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["shard", "block"]):
            edges = group_edges(table, ["shard", "block"])
            for start, stop in zip(edges[:-1], edges[1:]):
                group = table.slice(start, stop - start)
                asks = group["planes"].is_null()
                held, asked = group.filter(pa.compute.invert(asks)), group.filter(asks)
                found = list(find(held, asked)) if held.num_rows and asked.num_rows else []
                if found:
                    columns = [pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*found)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    def dealt(table: DataFrame, count: int):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    held = rows.select("id", "label", "planes", dealt(rows, shards).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = anchors.withColumn("block", dealt(anchors, blocks)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    met = held.unionByName(asked, allowMissingColumns=True)
    return met.repartition("shard", "block").sortWithinPartitions("shard", "block").mapInArrow(run, schema)


def scaled_vectors(table: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector) with each component x as floor(scale * x), ready for ``hard_negatives``.

    Left out are rows without an id, a label or a vector, and those with a null or non-finite component.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull()
    return table.where(known & sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector")
    )


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor.

    ``rows`` has unique ids, labels and vectors of whole numbers below 2**20; ``is_anchor`` is a SQL
    condition on id. An anchor's positives are the ``positives`` other rows of its label with the
    highest inner products. For each, the ``negatives`` best rows of other labels are returned whose
    score is at least ``low`` and at most ``high`` percent of the positive's. Ties go to the smaller id,
    and equal vectors are rows like all others. A shorter vector counts as filled up with zeros. An
    anchor without positives, or without rows in reach of them, gives no row, nor does an empty table.
    """
    size, least, most = rows.select(F.size("vector").alias("n"), F.array_min("vector").alias("a"), F.array_max("vector").alias("b")).agg(F.max("n"), F.min("a"), F.max("b")).first()
    size, least, most = size or 1, least or 0, most or 0
    planes = max(most, ~least).bit_length() + 1
    full = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy().reshape(-1, size)
            packed = [row.tobytes() for row in bit_planes(values, planes)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(packed, pa.binary())], ["id", "label", "planes"])

    packed = stage_table(full.mapInArrow(pack, "id long, label long, planes binary"), "bit-planes")
    anchors = stage_table(full.where(is_anchor), "anchors")
    near = _meet(packed, anchors, _positives(positives), "anchor_id long, positive_id long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    chosen = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    asked = stage_table(anchors.join(chosen, "id"), "anchors-with-positives")
    pair = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    far = _meet(packed, asked, _negatives(negatives, low, high), pair)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
