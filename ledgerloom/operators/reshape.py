"""Unnest parallel (linked) lists into one row per position."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Add ``exprs`` as columns computed exactly once per row, behind a one-row generator.

    Catalyst inlines a projected expression into every later expression and filter that uses
    it, and pushes filters below exchanges. For expensive values (splitting a line of several
    megabytes) that means recomputing them per use, possibly in the scan task. Values produced
    by a generator (``inline(array(struct(...)))``, a lateral view of one row) are new
    attributes: later expressions read them and filters on them stay above the generator.
    """
    one_row = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*keep, F.inline(one_row))


def shortest_length(arrays: list[Column]) -> Column:
    """Number of positions all arrays share: the length of the shortest one."""
    sizes = [F.size(a) for a in arrays]
    return sizes[0] if len(sizes) == 1 else F.least(*sizes)


def unnest_linked_lists(
    df: DataFrame,
    lists: Mapping[str, Column],
    keep: list[str],
    length: Column | None = None,
    position_col: str = "position",
) -> DataFrame:
    """One row per list position: element i of every list forms row i, parent columns repeated.

    Positions after ``length`` (default: the shortest list) are dropped, so a position that
    not every list has never appears padded with nulls. Each list expression is evaluated once,
    inside one zip, and ``position_col`` is 1-based.

    The explode is an outer one because Catalyst puts a filter for non-empty arrays before an inner one,
    which would split every list again. Rows that it adds for empty or null lists have no position and are dropped.
    """
    names = list(lists)
    n = length if length is not None else shortest_length(list(lists.values()))
    staged = df.select(*keep, n.alias("_ll_len"), F.arrays_zip(*[lists[k].alias(k) for k in names]).alias("_ll_zip"))
    exploded = staged.select(*keep, "_ll_len", F.posexplode_outer("_ll_zip").alias("_ll_pos", "_ll_item"))
    return exploded.where(F.col("_ll_pos") < F.col("_ll_len")).select(
        *keep,
        (F.col("_ll_pos") + 1).cast("int").alias(position_col),
        *[F.col("_ll_item")[k].alias(k) for k in names],
    )
