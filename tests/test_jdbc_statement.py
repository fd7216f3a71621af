"""The merge statement carries identifiers only; values go through the staging table."""

import pytest

from picforge.sources.jdbc import merge_statement


def test_merge_statement():
    sql = merge_statement("calc.top_styles", "calc.top_styles_staging",
                          ["epid", "shopid", "styleid"], "url")
    assert sql == ('MERGE INTO "calc"."top_styles" t USING "calc"."top_styles_staging" s '
                   'ON t."epid" = s."epid" AND t."shopid" = s."shopid" AND t."styleid" = s."styleid" '
                   'WHEN MATCHED THEN UPDATE SET "url" = s."url"')


def test_update_from_only_null():
    sql = merge_statement("a", "b", ["k"], "url", dialect="update_from", only_null=True)
    assert sql == 'UPDATE "a" t SET "url" = s."url" FROM "b" s WHERE t."k" = s."k" AND t."url" IS NULL'


def test_rejects_unsafe_identifiers():
    with pytest.raises(ValueError):
        merge_statement("a; drop table x", "b", ["k"], "url")
