"""Classing a text value as a number, a date/time or text, and reading it.

Everything is built from regular expressions and exact constructors, so it
runs inside whole-stage code generation and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INTEGER_REAL = "INTEGER/REAL"
DATE_TIME = "DATE/TIME"
TEXT = "TEXT"

# Optional sign, digits with an optional fraction or a fraction alone, then an
# optional exponent. \z anchors at the very end (Java's $ also matches before
# a final line break).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# English month abbreviations, three letters each, in calendar order.
MONTH_ABBREVIATIONS = "janfebmaraprmayjunjulaugsepoctnovdec"

# Date/time layouts tried in order; the first that fits wins.
#   M/d/yyyy h:m:s a | M/d/yyyy H:m:s | M/d/yyyy | yyyy/M/d | MMM d, yyyy |
#   yyyy-MM-dd | yyyy-MM-ddTHH:mm:ss
_MDY_12H = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) ([AaPp][Mm])\z"
_MDY_24H = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
_MON_D_Y = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})\z"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_ISO_TS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _parts(value: Column, separators: str) -> Column:
    """The numeric fields of a value whose shape was already checked, split on ``separators``."""
    return F.split(value, separators)


def _int(parts: Column, i: int) -> Column:
    return F.get(parts, i).try_cast("int")


def _make(y: Column, m: Column, d: Column, hh: Column | None = None,
          mi: Column | None = None, ss: Column | None = None) -> Column:
    zero = F.lit(0)
    hh = zero if hh is None else hh
    mi = zero if mi is None else mi
    ss = zero if ss is None else ss
    # make_timestamp turns second 60 into the next minute; a written time
    # with second 60 is not a real time, so it is refused here. Every field
    # is a direct argument, so a shared split is computed once per row.
    return F.try_make_timestamp_ntz(y, m, d, hh, mi, F.when(ss < 60, ss).cast("decimal(8,6)"))


def _twelve_hour(value: Column) -> Column:
    p = _parts(F.when(value.rlike(_MDY_12H), value), "[/ :]")
    h = _int(p, 3)
    pm = F.upper(F.get(p, 6)) == "PM"
    hour = F.when((h >= 1) & (h <= 12), F.pmod(h, F.lit(12)) + F.when(pm, 12).otherwise(0))
    return _make(_int(p, 2), _int(p, 0), _int(p, 1), hour, _int(p, 4), _int(p, 5))


def parse_twelve_hour(value: Column) -> Column:
    """``M/d/yyyy h:m:s a`` (12 AM is midnight) to ``timestamp_ntz``; NULL when it does not fit."""
    return _twelve_hour(value)


# Token positions (after splitting on separators) of year, month, day, hour,
# minute and second for each layout, in layout order; 99 marks an absent field.
_FIELD_POSITIONS = [
    (2, 0, 1, 3, 4, 5),     # M/d/yyyy h:m:s a
    (2, 0, 1, 3, 4, 5),     # M/d/yyyy H:m:s
    (2, 0, 1, 99, 99, 99),  # M/d/yyyy
    (0, 1, 2, 99, 99, 99),  # yyyy/M/d
    (2, 99, 1, 99, 99, 99),  # MMM d, yyyy (month read from its name)
    (0, 1, 2, 99, 99, 99),  # yyyy-MM-dd
    (0, 1, 2, 3, 4, 5),     # yyyy-MM-ddTHH:mm:ss
]
_SHAPES = [_MDY_12H, _MDY_24H, _MDY, _YMD_SLASH, _MON_D_Y, _ISO_DATE, _ISO_TS]
_TOKEN_SEPARATORS = r"[^0-9A-Za-z]+|(?<=[0-9])T(?=[0-9])"


def parse_datetime(value: Column) -> Column:
    """Read ``value`` by the first date/time layout it fits wholly, as a real calendar time.

    The layout is the first anchored shape that fits; the value is split into
    tokens once, and each field is picked from the tokens by its position in
    that layout, so the whole parse stays one small expression.
    """
    layout = None
    for i, shape in enumerate(_SHAPES):
        layout = F.when(value.rlike(shape), F.lit(i + 1)) if layout is None else layout.when(
            value.rlike(shape), F.lit(i + 1))
    tokens = F.split(F.when(layout.isNotNull(), value), _TOKEN_SEPARATORS)

    def field(k: int) -> Column:
        pos = F.element_at(F.array(*[F.lit(row[k]) for row in _FIELD_POSITIONS]), layout)
        return F.get(tokens, pos).try_cast("int")

    month_pos = F.instr(F.lit(MONTH_ABBREVIATIONS), F.lower(F.get(tokens, 0)))
    month = F.when(layout == 5, F.when(F.pmod(month_pos, F.lit(3)) == 1,
                                       F.floor((month_pos + 2) / 3).cast("int"))).otherwise(field(1))
    h = field(3)
    pm = F.upper(F.get(tokens, 6)) == "PM"
    hour = F.when(layout == 1, F.when((h >= 1) & (h <= 12), F.pmod(h, F.lit(12)) + F.when(pm, 12).otherwise(0))
                  ).otherwise(F.coalesce(h, F.lit(0)))
    return _make(field(0), month, field(2), hour, F.coalesce(field(4), F.lit(0)), F.coalesce(field(5), F.lit(0)))


def is_number(value: Column) -> Column:
    return value.rlike(NUMBER_PATTERN)


def value_type(value: Column) -> Column:
    """INTEGER/REAL, else DATE/TIME, else TEXT, for a non-NULL text value."""
    return (F.when(is_number(value), F.lit(INTEGER_REAL))
            .when(parse_datetime(value).isNotNull(), F.lit(DATE_TIME))
            .otherwise(F.lit(TEXT)))


def format_datetime(ts: Column) -> Column:
    """Timestamps in reports: ``yyyy/MM/dd HH:mm:ss`` on a 24-hour clock."""
    return F.date_format(ts, "yyyy/MM/dd HH:mm:ss")


def typed_value(value: Column, kind: str) -> Column:
    """A text as a value of an inferred column type: numbers by value, times by the first layout that fits."""
    return {"string": value, "timestamp": parse_datetime(value)}.get(kind, value.try_cast(kind))
