"""Reading sorted partitions group by group inside ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_edges(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Row numbers at which a group of equal integer ``keys`` starts, and the number of rows."""
    changed = np.zeros(max(0, table.num_rows - 1), bool)
    for key in keys:
        values = table[key].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table[key].to_numpy()
        changed |= values[1:] != values[:-1]
    return np.r_[0, np.flatnonzero(changed) + 1, table.num_rows]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that never end inside a group, from batches sorted by ``keys``."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        last = int(group_edges(held, keys)[-2])
        if last:  # the last group may go on in the next batch
            yield held.slice(0, last).combine_chunks()
            held = held.slice(last).combine_chunks()
    if held is not None:
        yield held.combine_chunks()
