"""URL, file-name and date-text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RESOLVER_BASE = "https://resolver.example.test/img.do"
DEFAULT_OBJECT_BASE = "https://objects.example.test"


def encode_query_value(value: Column) -> Column:
    """Percent-encode a query value: keep A-Z a-z 0-9 - _ . ~, write every other
    UTF-8 byte as %XX (uppercase hex); space is %20.

    ``url_encode`` is form encoding (space as '+', '*' kept, '~' encoded); the
    three replacements turn it into the encoding above.  A literal '+' is
    already %2B, so every remaining '+' was a space.
    """
    form = F.url_encode(value)
    return F.replace(
        F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"), F.lit("~"),
    )


def resolver_url(cluster: Column, epid: Column, fileid: Column,
                 base: str = DEFAULT_RESOLVER_BASE) -> Column:
    """Resolver request URL with query parameters _cid, epid and fileId; null if a part is null."""
    return F.concat(
        F.lit(base), F.lit("?_cid="), encode_query_value(cluster),
        F.lit("&epid="), epid.cast("string"),
        F.lit("&fileId="), encode_query_value(fileid),
    )


def compact_date(d: Column) -> Column:
    """Date as eight-digit text yyyyMMdd."""
    return F.date_format(d, "yyyyMMdd")


def label_path(label: Column, name: Column, ext: str = ".jpg") -> Column:
    """``label/name.jpg``; null when any part is null (``concat`` keeps nulls)."""
    return F.concat(label.cast("string"), F.lit("/"), name, F.lit(ext))


def unsafe_name(name: Column, backslash: bool = False) -> Column:
    """True for names that cannot be a file name inside the dataset folder."""
    bad = (name == "") | name.contains("/") | name.contains("..")
    if backslash:
        bad = bad | name.contains("\\")
    return bad
