"""Cleaning the service-request log.

The cleaning job reads the log once to measure missing rates (a single
aggregate over all columns), then applies every rewrite in one projection:
typed timestamps, canonical complaint types and boroughs filled from ZIP codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.missing import MISSING_TOKENS, is_missing
from ..functions.valuetypes import parse_twelve_hour
from .ranges import find_range

TIMESTAMP_COLUMNS = {
    "created_date": "created_at",
    "closed_date": "closed_at",
    "resolution_action_updated_date": "updated_at",
}

# Complaint keywords applied in this order: the first occurrence of the keyword
# and everything after it become "<keyword> Complaint" (case-sensitive).
COMPLAINT_KEYWORDS = ["Street", "Highway", "Noise", "Taxi", "Water", "Ferry"]

# Inclusive ZIP ranges used to fill a missing borough; the first match wins.
BOROUGH_ZIP_RANGES = [
    ("BRONX", 10451, 10475),
    ("BROOKLYN", 11201, 11239),
    ("MANHATTAN", 10001, 10280),
    ("STATEN ISLAND", 10301, 10314),
    ("QUEENS", 11354, 11697),
]

# The five boroughs reported on, spelled as in the log.
BOROUGHS = ["BRONX", "BROOKLYN", "MANHATTAN", "STATEN ISLAND", "QUEENS"]

ALWAYS_DROPPED = ["park_facility_name"]
MAX_MISSING_PCT = 60.0


def missing_rates(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Per column: missing cells, all rows and percent missing, from one aggregate over the table."""
    toks = MISSING_TOKENS if tokens is None else tokens
    cols = df.columns
    aggs = [F.count_if(is_missing(F.col(c).cast("string"), toks)).alias(f"m{i}") for i, c in enumerate(cols)]
    one = df.agg(F.count("*").alias("n_rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("n_missing"))
                      for i, c in enumerate(cols)])
    return one.select(F.inline(pairs), "n_rows").select(
        "column_name", F.col("n_missing").cast("bigint"), F.col("n_rows").cast("bigint"),
        F.try_divide(F.col("n_missing") * 100.0, F.col("n_rows")).alias("pct_missing"))


def sparse_columns(rates: DataFrame, max_pct: float = MAX_MISSING_PCT,
                   also: list[str] | None = None) -> DataFrame:
    """Columns the cleaning job drops: more than ``max_pct`` missing, or named in ``also``."""
    named = ALWAYS_DROPPED if also is None else also
    sparse = F.col("pct_missing") > max_pct
    return rates.where(sparse | F.col("column_name").isin(*named)).select(
        "column_name", "pct_missing",
        F.when(sparse, F.lit("sparse")).otherwise(F.lit("named")).alias("reason"))


def parse_request_timestamps(df: DataFrame) -> DataFrame:
    """The three text dates read as 12-hour ``M/d/yyyy h:m:s a`` timestamps; anything else is NULL."""
    return df.select("unique_key", *[parse_twelve_hour(F.col(src)).alias(dst)
                                     for src, dst in TIMESTAMP_COLUMNS.items()])


def canonical_complaint(col: Column) -> Column:
    out = col
    for word in COMPLAINT_KEYWORDS:
        out = F.regexp_replace(out, f"(?s){word}.*", f"{word} Complaint")
    return out


def complaint_type_canonical(df: DataFrame) -> DataFrame:
    """Each distinct raw complaint type with its canonical name and row count."""
    return (df.groupBy("complaint_type").agg(F.count("*").alias("n_rows"))
            .select("complaint_type", canonical_complaint(F.col("complaint_type")).alias("canonical"), "n_rows"))


def zip5(zip_col: Column) -> Column:
    """The first five characters of a ZIP as a number, when they are five ASCII digits."""
    return F.when(zip_col.rlike("^[0-9]{5}"), F.substring(zip_col, 1, 5).cast("int"))


def borough_from_zip(zip_col: Column) -> Column:
    z = zip5(zip_col)
    out = None
    for name, lo, hi in BOROUGH_ZIP_RANGES:
        cond = z.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def impute_borough(borough: Column, zip_col: Column) -> Column:
    """Keep a present borough (any spelling); fill a NULL one from the ZIP ranges."""
    return F.coalesce(borough, borough_from_zip(zip_col))


def borough_imputation(df: DataFrame) -> DataFrame:
    filled = impute_borough(F.col("borough"), F.col("incident_zip"))
    return df.select("unique_key", F.col("borough").alias("borough_raw"), "incident_zip",
                     filled.alias("borough"),
                     (F.col("borough").isNull() & filled.isNotNull()).alias("imputed"))


def house_numbers(df: DataFrame) -> DataFrame:
    """``df`` with ``zip5``, ``number`` (1 to 9 digits that start the address before a space) and ``street`` (the rest, lower-cased)."""
    address = r"(?s)^([0-9]{1,9}) (.*)\z"
    number = F.nullif(F.regexp_extract("incident_address", address, 1), F.lit(""))
    street = F.nullif(F.lower(F.trim(F.regexp_extract("incident_address", address, 2))), F.lit(""))
    return df.withColumns({"zip5": zip5(F.col("incident_zip")), "number": number.cast("long"), "street": street})


def address_ranges(df: DataFrame) -> DataFrame:
    """For each borough, street and ZIP code found together, the lowest and the highest house number."""
    known = house_numbers(df).where("borough IS NOT NULL AND street IS NOT NULL AND number IS NOT NULL AND zip5 IS NOT NULL")
    return (known.groupBy("borough", "street", "zip5").agg(F.min("number").alias("low"), F.max("number").alias("high"))
            .withColumn("width", F.col("high") - F.col("low")))


def zip_from_ranges(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows without a ZIP code with that of the narrowest range their house number lies in, ties going to the lowest code."""
    unknown = house_numbers(df).where("zip5 IS NULL").select("unique_key", "incident_address", "borough", "street", "number")
    found = find_range(unknown, ranges, "number", ["borough", "street"], ["width", "zip5"])
    return found.select("unique_key", "incident_address", "borough", F.lpad(F.col("zip5").cast("string"), 5, "0").alias("zip_code"), "low", "high")


def clean_requests(df: DataFrame, dropped: list[str]) -> DataFrame:
    """One projection: drop ``dropped``, type the dates, canonical complaints, filled boroughs."""
    out = []
    for c in df.columns:
        if c in dropped:
            continue
        if c in TIMESTAMP_COLUMNS:
            out.append(parse_twelve_hour(F.col(c)).alias(c))
        elif c == "complaint_type":
            out.append(canonical_complaint(F.col(c)).alias(c))
        elif c == "borough":
            out.append(impute_borough(F.col("borough"), F.col("incident_zip")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def columns_to_drop(df: DataFrame, max_pct: float = MAX_MISSING_PCT) -> list[str]:
    """Names of the columns to drop; the one-row-per-column rate table is small by construction."""
    return [r["column_name"] for r in sparse_columns(missing_rates(df), max_pct).collect()]


def clean_service_requests(df: DataFrame, max_pct: float = MAX_MISSING_PCT) -> DataFrame:
    return clean_requests(df, columns_to_drop(df, max_pct))
