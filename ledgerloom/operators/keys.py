"""Surrogate keys without a single-partition sort.

A global ``row_number()`` puts every row on one task and ``monotonically_increasing_id()``
leaves gaps. Instead rows are range-partitioned on the sort key into buckets, the buckets are
written to the reliable checkpoint folder (so the bucket of every row is fixed even if tasks
are retried), bucket sizes are counted, and each row gets its bucket's offset plus its rank
inside the bucket. The offsets table has one row per bucket, so broadcasting it is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import reliable_checkpoint, shuffle_partitions

_BUCKET = "_ll_bucket"
_LOCAL = "_ll_local"
_OFFSET = "_ll_offset"
_SIZE = "_ll_size"
_LOCAL_MASK = (1 << 33) - 1


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _bucketed(df: DataFrame, order: Sequence[str | Column], num_buckets: int | None) -> DataFrame:
    n = num_buckets or shuffle_partitions(df.sparkSession)
    cols = _as_columns(order)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    # monotonically_increasing_id() is (partition << 33) + row index in iteration order, and the
    # partition was just sorted, so the low bits are the row's rank inside its bucket.
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn(_BUCKET, F.shiftrightunsigned(mid, 33)).withColumn(_LOCAL, mid.bitwiseAND(F.lit(_LOCAL_MASK)))
    return reliable_checkpoint(tagged)


def _bucket_offsets(bucketed: DataFrame, weight: Column) -> DataFrame:
    sizes = bucketed.groupBy(_BUCKET).agg(F.sum(weight).alias(_SIZE))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_BUCKET, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).cast("long").alias(_OFFSET))


def dense_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N without gaps in ascending ``order``.

    Rows equal in ``order`` get distinct consecutive numbers in an unspecified order; callers
    number distinct rows.
    """
    bucketed = _bucketed(df, order, num_buckets)
    offsets = _bucket_offsets(bucketed, F.lit(1))
    numbered = bucketed.join(F.broadcast(offsets), _BUCKET).withColumn(
        id_col, (F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("long")
    )
    return numbered.drop(_BUCKET, _LOCAL, _OFFSET)


def arrival_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    weight: str,
    start_col: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add ``start_col``: the first of ``weight`` consecutive ids each row owns, in ``order``.

    With weight = number of order lines of a packed line, row r owns ids
    start..start+weight-1, and ids over all rows run 1..sum(weight) without gaps.
    """
    bucketed = _bucketed(df, order, num_buckets)
    offsets = _bucket_offsets(bucketed, F.col(weight))
    running = Window.partitionBy(_BUCKET).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_running = bucketed.withColumn("_ll_running", F.sum(weight).over(running))
    numbered = with_running.join(F.broadcast(offsets), _BUCKET).withColumn(
        start_col, (F.col(_OFFSET) + F.col("_ll_running") - F.col(weight) + 1).cast("long")
    )
    return numbered.drop(_BUCKET, _LOCAL, _OFFSET, "_ll_running")


def stored_row_ids(stored: DataFrame, place_col: str, id_col: str) -> DataFrame:
    """Number stored rows 1..N without gaps, by the place each had when it was written.

    ``place_col`` holds ``monotonically_increasing_id()`` of rows that were written in order: partitions
    ranged and sorted on the order wanted. One count per partition completes the number, so no row moves.
    """
    rows = stored.withColumn(_BUCKET, F.shiftrightunsigned(place_col, 33))
    offsets = _bucket_offsets(rows, F.lit(1))
    row_id = F.col(_OFFSET) + F.col(place_col).bitwiseAND(F.lit(_LOCAL_MASK)) + 1
    return rows.join(F.broadcast(offsets), _BUCKET).withColumn(id_col, row_id.cast("long")).drop(_BUCKET, _OFFSET, place_col)


def key_map(df: DataFrame, natural_key: str | Sequence[str], id_col: str) -> DataFrame:
    """Natural key -> id, keeping the highest id when several rows share the key."""
    keys = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    return df.groupBy(*keys).agg(F.max(id_col).alias(id_col))
