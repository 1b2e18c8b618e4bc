"""The calling-code seed: country, ISO code, calling code, local-number pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quantifier written {m-n} where {m,n} is meant.
_BROKEN_QUANTIFIER = r"\{(\d+)-(\d+)\}"


def repair_pattern(col):
    """Rewrite every ``{m-n}`` quantifier as ``{m,n}``; other text unchanged."""
    return F.regexp_replace(col, _BROKEN_QUANTIFIER, "{$1,$2}")


def load_calling_codes(codes: DataFrame) -> DataFrame:
    """Calling codes as text with validation patterns repaired."""
    return codes.select(
        "country_name", "iso_2",
        F.col("calling_code").cast("string").alias("calling_code"),
        repair_pattern(F.col("expected_regex")).alias("expected_regex"))
