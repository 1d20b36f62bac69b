"""Word lists for the semantic detectors, as one (lexicon, term) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.text import strip_bom, strip_ws


def clean_lexicons(terms: DataFrame) -> DataFrame:
    """Byte-order mark removed, white space trimmed, NULL and empty dropped, exact repeats collapsed."""
    term = strip_ws(strip_bom(F.col("term")))
    return (terms.select("lexicon", term.alias("term"))
            .where(F.col("term").isNotNull() & (F.col("term") != "")).distinct())
