"""Cleaning raw header names into unique, SQL-safe column names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters with a spelled-out replacement in column names, in the order
# they are applied; every other character that is not an ASCII letter or
# digit becomes "_".
SYMBOL_WORDS = [
    ("#", "num"), ("%", "percent"), ("@", "at"), ("&", "and"), ("$", "dollar"),
    ("+", "plus"), ("=", "equal"), ("^", "6"), ("!", "ex"),
]


def sanitize_name(raw: Column) -> Column:
    """One raw header field to its SQL-safe spelling (before de-duplication)."""
    out = raw
    for symbol, word in SYMBOL_WORDS:
        out = F.replace(out, F.lit(symbol), F.lit(word))
    return F.regexp_replace(out, "[^A-Za-z0-9]", "_")


def dedupe_names(names: Column) -> Column:
    """Make an array of names unique ignoring case, left to right.

    A name already taken (ignoring case) by an earlier one gets ``_2``, or the
    first of ``_3``, ``_4``, ... still free. Runs as one higher-order
    expression on the header row, so it needs no shuffle.
    """
    empty = F.array().cast("array<string>")

    def step(acc: Column, name: Column) -> Column:
        taken = F.transform(acc, F.lower)
        free_suffix = F.filter(
            F.sequence(F.lit(2), F.size(acc) + 2),
            lambda k: ~F.array_contains(taken, F.lower(F.concat(name, F.lit("_"), k.cast("string")))),
        )[0]
        chosen = F.when(~F.array_contains(taken, F.lower(name)), name).otherwise(
            F.concat(name, F.lit("_"), free_suffix.cast("string")))
        return F.concat(acc, F.array(chosen))

    return F.aggregate(names, empty, step)


def clean_header_names(raw_names: Column) -> Column:
    return dedupe_names(F.transform(raw_names, sanitize_name))
