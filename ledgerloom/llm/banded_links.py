"""From banded signatures to exact links: the shared second half of near-duplicate searches.

A signature is ``k`` 16-bit values, four to a bigint, that agree between two sets in about the share of places that
the sets have in common. Units whose values agree over a whole band meet in a bucket. In a bucket
of any size the closest pairs that connect it are kept (a maximum spanning forest by estimated
similarity), so a bucket of n units yields fewer than n pairs, not n squared. What these pairs
connect is a group: two units that may be similar are never in different groups. Within a group the
texts are compared exactly, each linked unit with all that are not linked yet, so a unit finds its
partner whichever pair the estimate preferred.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_groups import group_edges, whole_groups
from ledgerloom.llm.text_arrays import SLICE_BYTES, cells, mix, shingles, slices, text_bytes, words
from ledgerloom.operators.components import connected_components
from ledgerloom.session import release_shuffles, stage_table

BLOCK = 4096
#: Text of a block; a task holds two.
BLOCK_BYTES = 16 << 20


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band and unit, from an (n, k) array of 64-bit signature values."""
    out = np.empty((len(signature), bands), np.int64)
    for band in range(bands):
        key = np.full(len(signature), band + 1, np.uint64)
        for column in range(band * rows, band * rows + rows):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, column])
        out[:, band] = key.view(np.int64)
    return out


def list_column(rows: np.ndarray) -> pa.ListArray:
    """An (n, m) array as a column of n lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def spanning_forest(signatures: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of a maximum spanning forest over units whose signatures agree in ``floor`` of places.

    Grows one tree at a time from the unit that is closest to those already placed, comparing one
    signature with all others per step, so memory stays linear in the number of units.
    """
    n, k = signatures.shape
    least = int(np.ceil(floor * k))
    best, parent, out = np.full(n, -1), np.full(n, -1), np.zeros(n, bool)
    left, right, now = [], [], 0
    for _ in range(n - 1):
        out[now] = True
        agree = np.count_nonzero(signatures == signatures[now], axis=1)
        closer = agree > best
        best[closer], parent[closer] = agree[closer], now
        now = int(np.argmax(np.where(out, -1, best)))
        if best[now] >= least:
            left.append(parent[now])
            right.append(now)
    return np.array(left, np.int64), np.array(right, np.int64)


def _forests(floor: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = ["bucket", "block_a", "block_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            ids = table["id"].to_numpy()
            signatures = table["signature"].combine_chunks().flatten().to_numpy().view(np.uint16).reshape(len(ids), -1)
            edges = group_edges(table, keys)
            found = []
            for start, stop in zip(edges[:-1], edges[1:]):
                i, j = spanning_forest(signatures[start:stop], floor)
                found.append(np.stack([ids[start + i], ids[start + j]]))
            pairs = np.sort(np.concatenate(found, axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def candidate_pairs(sketches: DataFrame, floor: float, block: int = BLOCK) -> DataFrame:
    """Distinct pairs (a < b) of ids that connect each bucket of ``sketches`` (id, bands, signature).

    A bucket above ``block`` units is dealt over blocks by a hash of the id, and every two blocks
    are compared in a task of their own; each task holds two blocks at most.
    """
    members = sketches.select("id", F.explode("bands").alias("bucket")).repartition("bucket")  # counted and joined in place
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    spread = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("spread")).cast("int")
    met = (
        members.join(buckets, "bucket")
        .withColumn("spread", spread)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("spread") - 1)))
        .where((F.col("spread") == 1) | (F.col("own") != F.col("other")))
        .select("id", "bucket", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"))
    )
    return (
        met.join(sketches.select("id", "signature"), "id")
        .repartition("bucket", "block_a", "block_b")
        .sortWithinPartitions("bucket", "block_a", "block_b", "id")
        .mapInArrow(_forests(floor), "a long, b long")
        .distinct()
    )


def _entries(place: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all cells of ``units`` on end, and the offsets between the units."""
    size = place[units + 1] - place[units]
    at = np.r_[0, np.cumsum(size)]
    return np.arange(at[-1]) + np.repeat(place[units] - at[:-1], size), at


def exact_forest(group: np.ndarray, row: np.ndarray, cell: np.ndarray, signatures: np.ndarray, threshold: float, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) that connect all units of a ``group`` with a Jaccard similarity of ``threshold`` or more.

    ``group`` is sorted and has one value per unit; (row, cell) are the cells of the units, sorted by
    row. Units whose signatures agree in less than ``floor`` of places are not similar. In each step one unit of every group is compared with those that no pair has reached, units
    already reached first. So no two units are compared twice, and n units that hang together
    take few steps.
    """
    n = len(group)
    place = np.r_[0, np.cumsum(np.bincount(row, minlength=n))]
    weight = np.diff(place)
    _, number = np.unique(mix(cell ^ mix(group[row].view(np.uint64))), return_inverse=True)
    marked = np.zeros(len(number) + 1, bool)
    state = np.ones(n, np.int64)  # 0: reached, 1: not reached, 2: compared with the rest
    left, right, live = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.arange(n)
    while len(live):
        edges = np.flatnonzero(np.r_[True, group[live][1:] != group[live][:-1]])
        sizes = np.diff(np.r_[edges, len(live)])
        pivot = np.minimum.reduceat(state[live] * n + live, edges) % n
        state[pivot] = 2
        waiting = state[live] == 1
        unit, other = live[waiting], np.repeat(pivot, sizes)[waiting]
        close = np.count_nonzero(signatures[unit] == signatures[other], axis=1) >= floor * signatures.shape[1]
        unit, other = unit[close], other[close]
        own = number[_entries(place, np.unique(other))[0]]
        marked[own] = True
        entries, at = _entries(place, unit)
        common = np.diff(np.r_[0, np.cumsum(marked[number[entries]])][at])
        marked[own] = False
        alike = common >= threshold * np.maximum(weight[unit] + weight[other] - common, 1)
        left.append(other[alike])
        right.append(unit[alike])
        state[unit[alike]] = 0
        more = np.add.reduceat((state[live] == 1).astype(np.int64), edges) > 0
        live = live[np.repeat(more, sizes) & (state[live] != 2)]
    return np.concatenate(left), np.concatenate(right)


def deal_groups(members: DataFrame, block: int = BLOCK, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add block_a and block_b to ``members`` (id, group, bytes, and others), still without their texts.

    A group above ``block`` units or ``block_bytes`` is dealt over blocks, and its members come once for
    every meeting of their block with another.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), F.sum("bytes").alias("total"))
    spread = F.ceil(F.greatest(F.col("n") / block, F.col("total") / block_bytes)).cast("int")
    large = sizes.withColumn("spread", spread).where("spread > 1").select("group", "spread")
    dealt = members.join(large, "group", "left").withColumn("spread", F.coalesce("spread", F.lit(1)))
    return (
        dealt.withColumn("own", F.pmod(F.xxhash64("id"), F.col("spread")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("spread") - 1)))
        .where((F.col("spread") == 1) | (F.col("own") != F.col("other")))
        .select(*members.columns, F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"))
    )


def exact_links(dealt: DataFrame, threshold: float, size: int, floor: float) -> DataFrame:
    """Links (a, b) that connect the similar units of each group, from units dealt by ``deal_groups`` with their text.

    Similar means a weighted Jaccard similarity of ``threshold`` or more over runs of ``size`` words.
    Every two blocks of a group are compared in a task of their own.
    """
    keys = ["group", "block_a", "block_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            edges = group_edges(table, keys)
            at = np.r_[0, np.cumsum(pc.binary_length(table["text"]).fill_null(0).to_numpy())][edges]
            first = 0
            while first < len(edges) - 1:  # some whole groups at a time
                last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
                part = table.slice(edges[first], edges[last] - edges[first])
                rows, found, done = [], [], 0
                for texts in slices(part.to_batches(), "text"):
                    word = words(*text_bytes(texts["text"]))
                    row, cell = cells(*shingles(word.hash, word.row, size))
                    rows.append(row + done)
                    found.append(cell)
                    done += texts.num_rows
                group = np.repeat(np.arange(last - first), np.diff(edges[first : last + 1]))
                signatures = part["signature"].combine_chunks().flatten().to_numpy().view(np.uint16).reshape(len(group), -1)
                i, j = exact_forest(group, np.concatenate(rows), np.concatenate(found), signatures, threshold, floor)
                ids = part["id"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[i], ids[j])), pa.array(np.maximum(ids[i], ids[j]))], ["a", "b"])
                first = last

    dealt = dealt.select("id", "text", "signature", *keys)
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long").distinct()


def links(sketches: DataFrame, texts: Callable[[DataFrame], DataFrame], threshold: float, size: int, floor: float) -> DataFrame:
    """Exact links (a, b) that connect near-equal units.

    ``sketches`` has id, bands, signature and the bytes of the text; ``texts`` adds the text to a table of
    units. Texts come last, when it is settled which units meet where, so they move once and are not stored.
    """
    pairs = stage_table(candidate_pairs(sketches, floor), "pairs")
    release_shuffles(sketches.sparkSession)
    groups = connected_components(pairs, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("group"))
    members = stage_table(groups.join(sketches.select("id", "signature", "bytes"), "id"), "groups")
    release_shuffles(sketches.sparkSession)
    return stage_table(exact_links(texts(deal_groups(members).drop("bytes")), threshold, size, floor), "links")
