"""Validity tests for the packed list elements, as column expressions.

Each test has an element form (one string) and a whole-field form (the ``;``-joined list). The
whole-field form is one linear match, so the common case of equal-length lists is checked without
splitting them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Element patterns, anchored at both ends with \A and \z (Java's $ would also match before a
# final line terminator). Quantities: one to nine ASCII digits. Prices: up to ten ASCII digits,
# optionally a point and more digits. Dates: exactly eight ASCII digits, from year 1 on (checked as a
# calendar date separately).
QUANTITY_ELEMENT = r"[0-9]{1,9}"
PRICE_ELEMENT = r"[0-9]{1,10}(?:\.[0-9]+)?"
DATE_ELEMENT = r"(?!0000)[0-9]{8}"


# Dates as text: months with their days, and 29 February in years that 4 divides but not 100, or 400 does.
_FOURTHS = r"(?:0[48]|[2468][048]|[13579][26])"
_CALENDAR_DATE = (
    r"(?:(?!0000)[0-9]{4}(?:(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31)"
    rf"|(?:[0-9]{{2}}{_FOURTHS}|{_FOURTHS}00)0229)"
)


def _whole_list(element: str) -> str:
    """Pattern of a whole field whose ``;`` elements all match ``element``.

    The repeated group is possessive, so Java loops over the elements. It would match a plain ``(?:;x)*``
    recursively, once per element, which overflows the stack on fields of several megabytes.
    """
    return rf"\A{element}(?:;{element})*+\z"


def _whole(element: str) -> str:
    return r"\A" + element + r"\z"


def valid_quantity(c: Column) -> Column:
    return c.rlike(_whole(QUANTITY_ELEMENT))


def valid_price(c: Column) -> Column:
    return c.rlike(_whole(PRICE_ELEMENT))


def checked_date(c: Column) -> Column:
    """yyyyMMdd text that is known to be a valid date, as a date."""
    dash = F.lit("-")
    return F.concat(F.substring(c, 1, 4), dash, F.substring(c, 5, 2), dash, F.substring(c, 7, 2)).try_cast("date")


def parse_date(c: Column) -> Column:
    """yyyyMMdd text to a date, or null when it is not a real calendar date."""
    return F.when(c.rlike(_whole(DATE_ELEMENT)), checked_date(c))


def valid_date(c: Column) -> Column:
    return parse_date(c).isNotNull()


def list_all_valid_quantities(field: Column) -> Column:
    """True when every ``;`` element of the field is a valid quantity."""
    return field.rlike(_whole_list(QUANTITY_ELEMENT))


def list_all_valid_prices(field: Column) -> Column:
    """True when every ``;`` element of the field is a valid price."""
    return field.rlike(_whole_list(PRICE_ELEMENT))


def list_all_valid_dates(field: Column) -> Column:
    """True when every ``;`` element of the field is a real calendar date."""
    return field.rlike(_whole_list(_CALENDAR_DATE))
