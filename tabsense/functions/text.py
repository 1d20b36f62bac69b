"""Small text expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space trimmed from list entries and word-list terms: ASCII white space
# (space, tab, CR, LF, vertical tab, form feed) and the no-break space U+00A0.
_WS = r"[\s ]"


def strip_ws(col: Column) -> Column:
    """Trim white space, the no-break space included, at both ends."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+\z", "")


def strip_bom(col: Column) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(col, "^﻿", "")
