"""Tests of whole values for the pattern detectors.

Repeated parts are possessive (``++``, ``*+``): Java then loops over them where it
would otherwise recurse, so a value of any length is safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# Optional country code and white space; area code, in brackets or not; three
# and four digits, each after an optional space, dot or dash.
PHONE = r"^(\+[0-9]{1,2}\s)?(\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}\z"

ZIPCODE = r"^[0-9]{5}\z"

# A host is words between single dots or dashes; its last word, and what may
# follow it, are tested apart from the rest.
SCHEME = "^https?://"
HOST = r"^[a-z0-9]++(?:[.-][a-z0-9]++)*+"
AFTER_HOST = r"(?s)^(?::[0-9]{1,5})?(?:/.*+)?\z"
TOP_DOMAIN = r"\.[a-z]{2,5}\z"

# Whole degrees and decimals of a latitude and a longitude.
COORDINATES = r"^\(?-?([0-9]{1,2})(\.[0-9]++)?, ?-?([0-9]{1,3})(\.[0-9]++)?\)?\z"


def is_phone(value: Column) -> Column:
    return value.rlike(PHONE)


def is_zipcode(value: Column) -> Column:
    return value.rlike(ZIPCODE)


def is_website(value: Column) -> Column:
    """An optional scheme, a lower-case host ending in a top-level domain, an optional port and path."""
    address = F.regexp_replace(value, SCHEME, "")
    host = F.regexp_extract(address, HOST, 0)
    return host.rlike(TOP_DOMAIN) & F.substr(address, F.length(host) + 1).rlike(AFTER_HOST)


def is_lat_lon(value: Column) -> Column:
    """A latitude up to 90 and a longitude up to 180 degrees, with decimals unless they are the limit."""
    def within(group: int, limit: int) -> Column:
        degrees = F.regexp_extract(value, COORDINATES, group).try_cast("int")
        decimals = F.regexp_extract(value, COORDINATES, group + 1)
        return ((degrees < limit) & (decimals != "")) | ((degrees == limit) & ~decimals.rlike("[1-9]"))

    return value.rlike(COORDINATES) & within(1, 90) & within(3, 180)


PATTERN_DETECTORS: dict[str, Callable[[Column], Column]] = {
    "Phone Number": is_phone,
    "Zipcode": is_zipcode,
    "Websites": is_website,
    "Latitude/Longitude": is_lat_lon,
}
