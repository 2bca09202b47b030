"""Typing of delivered text: strict integer, date, timestamp and flag parsers.

Each parser returns NULL for NULL input and also NULL for text it cannot
read; :func:`fails` tells the two apart, so one expression both types a value
and flags it for the quarantine reports. All parsers are built-in column
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted flag words, compared after trimming spaces and folding case.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]

# Placeholder texts that mean "no earlier score" in the last and prior scores.
SCORE_SENTINELS = ["", "P"]

_INT_TEXT = r"^[+-]?[0-9]+$"
# yyyy-MM-dd, optionally followed by a time part that is dropped.
_ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?$"
# Month-first dates as written in the historical file.
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces only (tabs and other white space stay)."""
    return F.btrim(c, F.lit(" "))


def parse_int(c: Column) -> Column:
    """Strict integer: optional sign and digits, surrounding spaces allowed."""
    t = trim_spaces(c)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def parse_sentinel_int(c: Column) -> Column:
    """Integer where ``''`` and ``'P'`` mean "none" and become NULL."""
    return F.when(~c.isin(SCORE_SENTINELS), parse_int(c))


def parse_date(c: Column) -> Column:
    """``yyyy-MM-dd`` (any time part dropped) or ``M/d/yyyy``; impossible days fail."""
    return (F.when(c.rlike(_ISO_DATE),
                   F.try_to_date(F.regexp_extract(c, _ISO_DATE, 1), "yyyy-MM-dd"))
             .when(c.rlike(_US_DATE), F.try_to_date(c, "M/d/yyyy")))


def parse_timestamp(c: Column) -> Column:
    """Zoneless ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction."""
    return F.when(c.rlike(_ISO_TIMESTAMP), c.try_cast("timestamp_ntz"))


def parse_flag(c: Column) -> Column:
    """Boolean word, trimmed and case-free."""
    w = F.lower(trim_spaces(c))
    return F.when(w.isin(TRUE_WORDS), F.lit(True)).when(w.isin(FALSE_WORDS), F.lit(False))


def fails(raw: Column, typed: Column) -> Column:
    """True when a delivered value is present but could not be typed."""
    return raw.isNotNull() & typed.isNull()


# Parser for each kind of typed raw column.
PARSERS = {
    "date": parse_date,
    "int": parse_int,
    "sentinel_int": parse_sentinel_int,
    "flag": parse_flag,
    "timestamp": parse_timestamp,
}


def inspection_kinds() -> dict[str, str]:
    """Kind of each typed raw inspection column."""
    from platewise.sources import schemas as S
    kinds = {}
    kinds.update({c: "date" for c in S.DATE_COLUMNS})
    kinds.update({c: "int" for c in S.STRICT_INT_COLUMNS})
    kinds.update({c: "sentinel_int" for c in S.SENTINEL_INT_COLUMNS})
    kinds.update({c: "flag" for c in S.FLAG_COLUMNS})
    kinds.update({c: "timestamp" for c in S.TIMESTAMP_COLUMNS})
    return kinds


def typed(kind: str, c: Column) -> Column:
    """Typed value of ``c`` read as ``kind``."""
    return PARSERS[kind](c)


def bad(kind: str, c: Column) -> Column:
    """True when ``c`` holds text that ``kind`` cannot read (sentinels are allowed)."""
    failed = fails(c, PARSERS[kind](c))
    if kind == "sentinel_int":
        return failed & ~c.isin(SCORE_SENTINELS)
    return failed


def timestamp_literal(ts) -> Column:
    """A zoneless timestamp literal, independent of the Python and session time zones."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
