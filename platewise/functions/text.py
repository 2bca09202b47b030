"""Text expressions: short dates, key trimming, geocoder query text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.typing import trim_spaces


def short_date(d: Column) -> Column:
    """Date as ``MM/dd/yy`` text (two-digit month, day and year); NULL stays NULL."""
    return F.date_format(d, "MM/dd/yy")


def percent_encode(c: Column, space_as_plus: bool) -> Column:
    """Percent-encode UTF-8 bytes in upper-case hex, keeping ``A-Z a-z 0-9 - . _ ~``.

    Spark's ``url_encode`` follows form encoding: it writes a space as ``+``,
    leaves ``*`` alone and encodes ``~``. Those three differences are fixed
    here, so the result is plain percent-encoding (with ``+`` for a space when
    ``space_as_plus``).
    """
    e = F.url_encode(c)
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    if not space_as_plus:
        # A literal '+' is encoded as %2B, so every '+' left stands for a space.
        e = F.replace(e, F.lit("+"), F.lit("%20"))
    return e


def geocode_query(address: Column, city: Column, state: Column, zipcode: Column) -> Column:
    """Query text of one address lookup.

    Each part loses its leading and trailing spaces; inner spaces of address,
    city and state become ``+``, everything else outside the unreserved set is
    percent-encoded (a space in the zip code becomes ``%20``); the four parts
    are joined with ``+``. A NULL part gives NULL (``concat``, not
    ``concat_ws``, which would silently skip it).
    """
    return F.concat(
        percent_encode(trim_spaces(address), True), F.lit("+"),
        percent_encode(trim_spaces(city), True), F.lit("+"),
        percent_encode(trim_spaces(state), True), F.lit("+"),
        percent_encode(trim_spaces(zipcode), False))
