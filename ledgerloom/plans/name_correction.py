"""Misspelled product names, led back to the catalog product that they mean."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.load import ExportLoad
from ledgerloom.schema import LIST_FIELDS
from ledgerloom.session import stage_table

#: Edits up to which a name counts as a misspelling of another.
MOST_EDITS = 2

# An edit changes at most two neighbouring parts of a name (a swap across their border), so of one part more
# than twice the edits, at least one stays whole.
PARTS = 2 * MOST_EDITS + 1


def edit_distance(a: str, b: str, most: int = MOST_EDITS) -> int:
    """Fewest single-character inserts, deletes, replacements and swaps of neighbours from ``a`` to ``b``.

    Swapped characters are not edited again. Distances above ``most`` come out as ``most + 1``; only cells
    that near the diagonal are computed, so the work grows with the length of the names.
    """
    far = most + 1
    earlier, last = {}, {j: j for j in range(min(most, len(b)) + 1)}
    for i in range(1, len(a) + 1):
        row = {}
        for j in range(max(0, i - most), min(len(b), i + most) + 1):
            cost = [last.get(j, far) + 1]
            if j:
                cost += [row.get(j - 1, far) + 1, last.get(j - 1, far) + (a[i - 1] != b[j - 1])]
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                cost.append(earlier.get(j - 2, far) + 1)
            row[j] = min(cost)
        earlier, last = last, row
    return min(last.get(len(b), far), far)


@F.pandas_udf(T.IntegerType())
def edit_distances(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([edit_distance(x, y) for x, y in zip(a, b)], dtype="int32")


def _part(length: Column, part: Column) -> tuple[Column, Column]:
    """(characters before, size) of one of the parts into which a name of ``length`` is cut."""
    begin = F.floor(part * length / PARTS).cast("int")
    return begin, F.floor((part + 1) * length / PARTS).cast("int") - begin


def similar_names(names: DataFrame, listed: DataFrame) -> DataFrame:
    """All pairs (name, listed_name, distance) within ``MOST_EDITS`` of each other; no pair is missed.

    Both tables hold distinct names, in columns ``name`` and ``listed_name``. Names meet where a part of
    the listed one stands in the other, moved by no more than the edits. Only listed names shorter than
    the number of parts have empty ones, and meet every name of about their length.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    begin, size = _part(F.col("length"), F.col("part"))
    known = listed.select("listed_name", F.length("listed_name").alias("length"), parts)
    known = known.select("listed_name", "length", "part", F.substr("listed_name", begin + 1, size).alias("text"))

    own = F.length("name")
    lengths = F.sequence(F.greatest(own - MOST_EDITS, F.lit(0)), own + MOST_EDITS)
    sought = names.select("name", F.explode(lengths).alias("length")).select("*", parts)
    sought = sought.select("*", F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))).alias("moved"))
    start = begin + F.col("moved")
    sought = sought.where((start >= 0) & (start + size <= own))
    sought = sought.select("name", "length", "part", F.substr("name", start + 1, size).alias("text")).distinct()

    # A swap is two replacements, so twice the edits bound the plain distance, which is cheaper to find.
    near = F.levenshtein("name", "listed_name", 2 * MOST_EDITS) >= 0
    pairs = sought.join(known, ["length", "part", "text"]).where(near).select("name", "listed_name").distinct()
    return pairs.withColumn("distance", edit_distances("name", "listed_name")).where(F.col("distance") <= MOST_EDITS)


def correct_product_names(load: ExportLoad, catalog: DataFrame, store_dir: str) -> DataFrame:
    """Per sold product name that the catalog lacks: the one listed name nearest to it, if there is just one.

    Stores all order lines, under their corrected names, in ``<store_dir>/order_lines`` (``written_name`` keeps the
    name as delivered), and names without a single correction in ``<store_dir>/review``.
    """
    listed = catalog.select(F.col("product_name").alias("listed_name")).distinct()
    lines = load.order_lines(LIST_FIELDS, keep=["name_key"])
    sold = lines.groupBy("ProductName").agg(F.count("*").alias("order_lines"))
    unknown = stage_table(sold.join(listed, F.col("ProductName") == F.col("listed_name"), "left_anti"), "unknown-names")
    pairs = similar_names(unknown.select(F.col("ProductName").alias("name")), listed)
    ties = pairs.groupBy("name", "distance").agg(F.count("*").alias("candidates"), F.min("listed_name").alias("listed_name"))
    nearest = ties.groupBy(F.col("name").alias("ProductName")).agg(F.min(F.struct("distance", "candidates", "listed_name")).alias("best"))
    result = unknown.join(nearest, "ProductName", "left").select(
        "ProductName",
        F.when(F.col("best.candidates") == 1, F.col("best.listed_name")).alias("corrected_name"),
        F.col("best.distance").alias("distance"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        "order_lines",
    )
    result = stage_table(result, "corrected-names")
    corrected = result.where("corrected_name IS NOT NULL").select("ProductName", "corrected_name")
    named = lines.join(corrected, "ProductName", "left").withColumnRenamed("ProductName", "written_name")
    named = named.withColumn("ProductName", F.coalesce("corrected_name", "written_name")).drop("corrected_name")
    named.write.parquet(f"{store_dir.rstrip('/')}/order_lines")
    result.where("corrected_name IS NULL").write.parquet(f"{store_dir.rstrip('/')}/review")
    return result
