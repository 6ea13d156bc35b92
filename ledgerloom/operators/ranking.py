"""Ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def rank_desc(partition: Sequence[str], measure: str) -> Column:
    """1 + number of rows in the same partition with a strictly larger ``measure`` (as long).

    With an empty partition list this is a global rank; use it only on aggregated results
    whose size is bounded (months, regions), since the window then runs in one task.
    """
    w = Window.partitionBy(*partition).orderBy(F.desc(measure)) if partition else Window.orderBy(F.desc(measure))
    return F.rank().over(w).cast("long")
