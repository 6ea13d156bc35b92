"""Text normalization for fuzzy matching, as an Arrow-batched pandas UDF.

Spark has no built-in Unicode normalization, so this one helper runs in Python: NFC
composition, full case folding, outer whitespace stripped and inner whitespace runs collapsed
to one space. It processes whole Arrow batches, never one row per call.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _build_match_key():
    # Built as a closure so the function travels to Python workers by value and does not
    # require this package to be installed on the executors.
    def normalize_batch(values: pd.Series) -> pd.Series:
        import re
        import unicodedata

        run = re.compile(r"\s+")

        def one(value: str) -> str:
            return run.sub(" ", unicodedata.normalize("NFC", value).casefold()).strip()

        return values.map(one, na_action="ignore")

    return pandas_udf(normalize_batch, StringType())


# NFC, case-folded, whitespace-collapsed form of each value (null stays null).
match_key = _build_match_key()
