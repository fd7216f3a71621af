"""Expressions over the detector's JSON output and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from picforge.functions.strict_json import once, parse_whole

# A decimal literal: optional sign, digits, optional fraction.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
CONFIDENCE_TYPE = "decimal(38,18)"


# A number outside strings; whole strings are passed over from the last match on.
_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)')


def parse_spelled(text: Column) -> Column:
    """``parse_whole`` with every number as a string, spelled as in the text (``95.50``, ``9.5e1``)."""
    return parse_whole(F.regexp_replace(text, _NUMBER, '$1"$2"'))


def products_array(doc: Column) -> Column:
    """``Products`` of a parsed document as a variant array.

    ``Products`` may be a JSON array or a string whose text is a JSON array;
    the string is parsed strictly.  Anything else gives a variant without an
    element 0.
    """
    return once(F.try_variant_get(doc, "$.Products", "variant"), lambda products: F.when(
        F.try_variant_get(products, "$[0]", "variant").isNotNull(), products).otherwise(
        parse_spelled(F.try_variant_get(products, "$", "string"))))


def first_product(respond: Column) -> Column:
    """Element 0 of ``Products`` as a variant, parsing ``respond`` once and strictly.

    Only strict JSON counts (double-quoted strings, nothing after the value);
    navigation inside the variant needs no further parsing.  Numbers are strings
    in it, spelled as in the text.
    """
    return F.try_variant_get(products_array(parse_spelled(respond)), "$[0]", "variant")


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field_text(v: Column, field: str) -> Column:
    """A field of a variant object as text: strings unescaped, JSON null or a missing field as null."""
    return F.try_variant_get(v, f"$.{field}", "string")


def confidence_value(text: Column) -> Column:
    """Read confidence text as ``DECIMAL(38,18)``; anything but a plain decimal is null."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(CONFIDENCE_TYPE))


def file_stem(key: Column) -> Column:
    """Part of the key after its last '/', cut before the first '.' of that part."""
    return F.substring_index(F.substring_index(key, "/", -1), ".", 1)


def object_url(key: Column, base: str) -> Column:
    """Object-store URL: base, '/', key as stored (null key gives null)."""
    return F.concat(F.lit(base), F.lit("/"), key)
