"""CSV round trips and catalogue refreshes."""

import pytest

from navlake import schemas
from navlake.plans.catalog import refresh_catalog_snapshot
from navlake.sinks.csv import read_csv_table, write_csv_table
from navlake.sources.catalog import CatalogResponseError

NAMES = [
    (1, "Alder Growth"), (2, "Birch Income, Direct"), (3, 'Cedar "Liquid"'), (4, "  padded  "),
    (5, "no break"), (6, None), (7, ""), (8, "x" * 5000), (9, "multi\nline"), (10, "Élan – fund"),
]


def test_csv_round_trip_keeps_every_name(spark, scratch):
    df = spark.createDataFrame(NAMES, schemas.SCHEMES)
    write_csv_table(df, f"{scratch}/schemes")
    back = {r.scheme_code: r.scheme_name for r in read_csv_table(spark, f"{scratch}/schemes", schemas.SCHEMES).collect()}
    assert back == dict(NAMES)


def test_csv_binds_columns_by_header_name(spark, scratch):
    df = spark.createDataFrame(NAMES[:3], schemas.SCHEMES).select("scheme_name", "scheme_code")
    write_csv_table(df, f"{scratch}/swapped")
    back = read_csv_table(spark, f"{scratch}/swapped", schemas.SCHEMES)
    assert back.columns == ["scheme_code", "scheme_name"]
    assert {r.scheme_code: r.scheme_name for r in back.collect()} == dict(NAMES[:3])


def _pages(spark, rows):
    return spark.createDataFrame(rows, "http_status int, body string")


def test_refresh_binds_by_key_and_drops_bad_codes(spark, scratch):
    body = ('[{"schemeName": "B", "schemeCode": 2}, {"schemeCode": 1, "schemeName": "A, inc"},'
            ' {"schemeCode": "x"}, {"schemeName": "no code"}, {"schemeCode": 3, "schemeName": null}]')
    got = refresh_catalog_snapshot(spark, _pages(spark, [(200, body)]), f"{scratch}/cat")
    assert sorted((r.scheme_code, r.scheme_name) for r in got.collect()) == [(1, "A, inc"), (2, "B"), (3, None)]


@pytest.mark.parametrize("page", [(500, "[]"), (200, "[]"), (200, "{not json"), (200, '{"a": 1}')])
def test_unusable_response_keeps_old_snapshot(spark, scratch, page):
    path = f"{scratch}/cat"
    refresh_catalog_snapshot(spark, _pages(spark, [(200, '[{"schemeCode": 1, "schemeName": "kept"}]')]), path)
    with pytest.raises(CatalogResponseError):
        refresh_catalog_snapshot(spark, _pages(spark, [page]), path)
    kept = read_csv_table(spark, path, schemas.SCHEMES).collect()
    assert [(r.scheme_code, r.scheme_name) for r in kept] == [(1, "kept")]
