"""Parsing text that must be one complete JSON value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it.

    Spark repeats a column expression at each of its uses, and a parse of a
    parse multiplies them.
    """
    return F.transform(F.array(value), use)[0]


def parse_whole(text: Column) -> Column:
    """``text`` as a variant, or null unless all of it is strict JSON.

    The parser stops after the first value and ignores the rest.  Parsing the
    text as the first element of an array shows whether anything follows it:
    then the second element, the text's own checksum, is not found.
    """
    def parsed(text: Column) -> Column:
        mark = F.crc32(text.cast("binary"))
        both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
        return once(both, lambda both: F.when(F.try_variant_get(both, "$[1]", "long") == mark,
                                              F.try_variant_get(both, "$[0]", "variant")))
    return once(text, parsed)
