"""Expressions over resolver replies: the guard, the first URL and the reply status.

A reply is JSON text such as ``{"code":0,"data":{"url":[...]}}``.  The shape of
``data.url`` varies; the first URL is taken as follows:

- an array: element 0 if it is a string; the first value (document order) of
  element 0 if that is an object; element 0 of element 0 if that is an array;
- an object: element 0 of its first value (document order) if that is an array.

The URL must be a JSON string; anything else is a bad payload.  Key order is
read with ``from_json`` into a map, which keeps document order (a variant
would sort the keys).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from picforge.functions.strict_json import parse_whole

OK = "ok"
NETWORK_ERROR = "network_error"
NO_URL = "no_url"
BAD_PAYLOAD = "bad_payload"
BAD_INPUT = "bad_input"


def reply_guard(body: Column) -> Column:
    """True when 'data' and 'url' both occur and start after the first character."""
    return F.coalesce((F.instr(body, "data") > 1) & (F.instr(body, "url") > 1), F.lit(False))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _as_string(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _first_map_value(json_text: Column) -> Column:
    return F.element_at(F.map_values(F.from_json(json_text, "map<string,variant>")), 1)


def first_url(body: Column) -> Column:
    """The first URL of a strict-JSON reply, or null when the payload has none."""
    doc = parse_whole(body)
    url_v = F.try_variant_get(doc, "$.data.url", "variant")
    kind = _kind(url_v)
    e0 = F.try_variant_get(url_v, "$[0]", "variant")
    e0_kind = _kind(e0)
    from_array = (
        F.when(e0_kind == "STRING", _as_string(e0))
        .when(e0_kind.startswith("OBJECT"),
              _as_string(_first_map_value(F.get_json_object(body, "$.data.url[0]"))))
        .when(e0_kind.startswith("ARRAY"), _as_string(F.try_variant_get(e0, "$[0]", "variant")))
    )
    obj_first = _first_map_value(F.get_json_object(body, "$.data.url"))
    from_object = F.when(
        _kind(obj_first).startswith("ARRAY"),
        _as_string(F.try_variant_get(obj_first, "$[0]", "variant")),
    )
    return (
        F.when(doc.isNull(), F.lit(None).cast("string"))
        .when(kind.startswith("ARRAY"), from_array)
        .when(kind.startswith("OBJECT"), from_object)
    )


def reply_status(body: Column, url: Column) -> Column:
    """Status of one reply given its extracted URL: the first that applies of
    network_error (null body), no_url (guard fails), bad_payload (not strict JSON
    or no URL), ok."""
    return (
        F.when(body.isNull(), F.lit(NETWORK_ERROR))
        .when(~reply_guard(body), F.lit(NO_URL))
        .when(url.isNull(), F.lit(BAD_PAYLOAD))
        .otherwise(F.lit(OK))
    )
