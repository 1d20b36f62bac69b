"""The missing-value rule of the cleaning job."""

from __future__ import annotations

from pyspark.sql import Column

# Texts that count as missing, compared exactly (case-sensitive, untrimmed).
MISSING_TOKENS = ["", "NA", "N/A", "Unspecified", "0 Unspecified"]


def is_missing(value: Column, tokens: list[str] | None = None) -> Column:
    """True when the cell is NULL or equals one of the missing tokens."""
    toks = MISSING_TOKENS if tokens is None else tokens
    return value.isNull() | value.isin(*toks)
