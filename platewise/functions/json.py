"""Strict parsing of JSON objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_whole(text: str) -> Column:
    """The column ``text`` as a variant, or NULL unless all of it is one JSON value.

    The parser stops after the first value and ignores what follows. Inside an
    array and inside an object, anything that follows breaks one or the other.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), F.col(text), F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(F.col(text)))
