"""Text column expressions: line cleanup, list splitting and name handling."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions. (?U) makes \s and \S follow Unicode White_Space, so "whitespace of
# any kind" covers tabs, no-break spaces and the like, not just U+0020 as trim() does.
_OUTER_WHITESPACE = r"(?U)\A\s+|\s+\z"
_ANY_NON_WHITESPACE = r"(?U)\S"
_HAS_OUTER_WHITESPACE = r"(?U)\A\s|\s\z"


def drop_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return, as left by files exported with CRLF line ends."""
    return F.when(c.endswith("\r"), F.substr(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def has_content(c: Column) -> Column:
    """True when the text holds at least one non-whitespace character.

    Most texts show one early, so the whole text, which may be megabytes long, is searched only if its start is blank.
    """
    return F.substring(c, 1, 32).rlike(_ANY_NON_WHITESPACE) | c.rlike(_ANY_NON_WHITESPACE)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs and Unicode spaces included)."""
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def has_outer_whitespace(c: Column) -> Column:
    return c.rlike(_HAS_OUTER_WHITESPACE)


def split_fields(c: Column, separator: str = "\t") -> Column:
    """Split on a literal separator, keeping empty pieces (``a;;b`` gives three)."""
    return F.split(c, re.escape(separator), -1)


def split_list(c: Column, separator: str = ";") -> Column:
    """Split a packed list field into its elements, keeping empty elements."""
    return F.split(c, re.escape(separator), -1)


def first_name(stripped_name: Column) -> Column:
    """Text before the first U+0020 space, or the whole name when it has none."""
    return F.substring_index(stripped_name, " ", 1)


def last_name(stripped_name: Column) -> Column:
    """Everything after the first U+0020 space, inner spaces kept; '' when there is none."""
    return F.when(F.instr(stripped_name, " ") > 0, F.substr(stripped_name, F.instr(stripped_name, " ") + 1)).otherwise(
        F.lit("")
    )


def full_name(first: Column, last: Column) -> Column:
    """The lookup name of a customer row: first name alone, or first, one space, last."""
    return F.when(last == "", first).otherwise(F.concat(first, F.lit(" "), last))
