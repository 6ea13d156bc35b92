"""Money arithmetic: exact decimal amounts, rounded half away from zero only when reported."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: Column, quantity: Column) -> Column:
    """Unit price times quantity in exact decimal arithmetic (decimal(12,2) x int)."""
    return price * quantity


def rounded(c: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's round is HALF_UP) and report it as a double."""
    return F.round(c, places).cast("double")
