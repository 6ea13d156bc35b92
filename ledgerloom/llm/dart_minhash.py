"""Near-duplicate documents by DartMinHash, a weighted MinHash that costs one pass over a text.

A document is the weighted set of its runs of five words; the weight of a run is how often it
occurs. Every unit of weight of every element owns an endless strip on which darts land at random
but, being drawn from the element's hash, at the same places in every document. A document looks
only at the first part of its strips, up to a height at which it should find enough darts for all
coordinates of its signature, and keeps the lowest dart of each coordinate. Two documents agree in
a coordinate with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.banded_links import band_keys, links, list_column
from ledgerloom.llm.text_arrays import cells, mix, shingles, slices, text_bytes, words
from ledgerloom.operators.components import connected_components
from ledgerloom.session import stage_table

BANDS, ROWS = 20, 5
SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Four standard errors of a 100-place signature below the threshold.
CANDIDATE_FLOOR = 0.64


def dart_signatures(row: np.ndarray, cell: np.ndarray, n: int, k: int) -> np.ndarray:
    """(n, k) signature values for the sets whose unit-weight cells are (row, cell).

    A set without cells keeps zeros. The gaps between the darts of a cell are exponential, so each
    cell yields its darts from the lowest up, and most cells of a long text yield none.
    """
    signature = np.zeros((n, k), np.uint64)
    lowest = np.full(n * k, np.inf)
    weight = np.bincount(row, minlength=n)
    height = k * (np.log(k) + 2) / np.maximum(weight, 1)
    dart, at = mix(cell), np.zeros(len(cell))
    todo = np.ones(n, bool)
    live_row = row
    while len(live_row):
        below = np.zeros(len(live_row), bool)
        slots, ranks, values = [], [], []
        live = np.arange(len(live_row))
        while len(live):  # the next dart of each strip that has not reached its height
            step = mix(dart[live] + np.uint64(0x9E3779B97F4A7C15))
            reached = at[live] - np.log(((step >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            under = reached < height[live_row[live]]
            live, step, reached = live[under], step[under], reached[under]
            dart[live], at[live] = step, reached
            value = mix(step ^ np.uint64(0xA0761D6478BD642F))
            slots.append(live_row[live] * k + (value % np.uint64(k)).astype(np.int64))
            ranks.append(reached)
            values.append(value)
        slots, ranks, values = np.concatenate(slots), np.concatenate(ranks), np.concatenate(values)
        order = np.argsort(-ranks, kind="stable")  # the lowest dart of a coordinate is written last
        slots, ranks, values = slots[order], ranks[order], values[order]
        fresh = ranks < lowest[slots]
        signature.ravel()[slots[fresh]] = values[fresh]
        lowest[slots[fresh]] = ranks[fresh]
        todo &= np.isinf(lowest.reshape(n, k)).any(1) & (weight > 0)
        below = todo[live_row]  # too few darts: look higher up on the same strips
        live_row, dart, at = live_row[below], dart[below], at[below]
        height = height * 2
    return signature


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        data, at = text_bytes(part["text"])
        found = words(data, at)
        row, cell = cells(*shingles(found.hash, found.row, SHINGLE_WORDS))
        some = np.flatnonzero(np.bincount(row, minlength=part.num_rows))
        if not len(some):
            continue
        signature = dart_signatures(row, cell, part.num_rows, BANDS * ROWS)[some]
        keys = band_keys(signature, BANDS, ROWS)
        short = signature.astype(np.uint16).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                part["id"].take(pa.array(some)),
                list_column(keys),
                list_column(short),
                pa.array(np.diff(at)[some]),
            ],
            ["id", "bands", "signature", "bytes"],
        )


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id, n_copies) for every row of ``docs``: its group of near-equal texts.

    Two texts are linked when their runs of five words (letters and digits, ASCII case ignored)
    have a weighted Jaccard similarity of 0.8 or more; a class is everything linked directly or
    through others and is named by its smallest id. ``n_copies`` counts rows with exactly the same
    text. Equal texts are one unit, so thousands of copies cost one comparison. Texts without
    words, nulls among them, are linked only with texts that are exactly equal; null equals
    null, not the empty text. Rows with a null id are left out. Ids must be unique.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    digest = F.xxhash64(F.sha2("text", 256), F.length("text"))
    copies = stage_table(source.select("id", digest.alias("digest"), F.col("text").isNull().alias("none")), "copies")
    units = copies.groupBy("digest", "none").agg(F.min("id").alias("unit"), F.count("*").alias("n_copies"))
    units = stage_table(units, "units")
    repeated = copies.join(units.where("n_copies > 1"), ["digest", "none"]).where("id <> unit").select("id")
    distinct = source.where("text IS NOT NULL").join(repeated, "id", "left_anti")
    sketches = stage_table(distinct.mapInArrow(_sketch, "id long, bands array<long>, signature array<long>, bytes long"), "sketches")
    found = links(sketches, lambda units: source.join(units, "id"), THRESHOLD, SHINGLE_WORDS, CANDIDATE_FLOOR)
    classes = connected_components(found, "a", "b").withColumnRenamed("node", "unit")
    named = units.join(classes, "unit", "left").withColumn("component", F.coalesce("component", "unit"))
    return copies.join(named, ["digest", "none"]).select(
        F.col("id").alias(id_col), F.col("component").alias("class_id"), "n_copies"
    )


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each class the row with the smallest id stays, whole and unchanged."""
    classes = near_duplicate_classes(docs, id_col, text_col)
    dropped = classes.where(F.col("class_id") != F.col(id_col)).select(id_col)
    return docs.join(dropped, id_col, "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, as (doc_id, class_id, n_copies)."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
