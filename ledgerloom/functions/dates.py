"""Calendar column expressions used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_label(d: Column) -> Column:
    """'Q1' (January-March) to 'Q4' (October-December)."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def calendar_year(d: Column) -> Column:
    return F.year(d).cast("long")


def month_name(d: Column) -> Column:
    """Full English month name, 'January' to 'December'."""
    return F.date_format(d, "MMMM")


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def week_start(d: Column) -> Column:
    """The Monday that starts the Monday-to-Sunday week holding ``d``."""
    return F.date_sub(F.next_day(d, "Mon"), 7)


def quarter_index(d: Column) -> Column:
    """Quarters counted from year 0, so differences give quarter offsets."""
    return F.year(d) * 4 + F.quarter(d) - 1
