"""Stored tables change whole or not at all, also when a writer stops midway or two write at once."""

import datetime as dt

import pytest

from navlake import schemas
from navlake.plans.catalog import refresh_catalog_snapshot, register_tables
from navlake.plans.loading import merge_nav_rows, read_nav_table, record_status
from navlake.sinks.csv import read_csv_table
from navlake.sources.catalog import CatalogResponseError
from navlake.sources.tables import read_table, table_path
from navlake.versions import VersionConflict, newest, publish, put_new, replace_table, unused_loads

STATUS = "scheme_code long, crawled_historical_data boolean"


def nav_rows(spark, day, values):
    rows = [(code, dt.date(2024, 1, 2), nav, "history", dt.date(2024, 1, day)) for code, nav in values.items()]
    return spark.createDataFrame(rows, schemas.NAV_HISTORY)


def stored_navs(spark, path):
    return {r.scheme_code: r.nav for r in read_nav_table(spark, path).collect()}


def test_a_reader_keeps_its_version_and_old_files_can_be_found(spark, scratch):
    path = f"{scratch}/nav"
    merge_nav_rows(spark, path, nav_rows(spark, 3, {1: 1.0}), buckets=1)
    earlier = read_nav_table(spark, path)
    assert unused_loads(spark, path) == []
    merge_nav_rows(spark, path, nav_rows(spark, 4, {1: 5.0}), buckets=1)
    assert earlier.first().nav == 1.0 and stored_navs(spark, path) == {1: 5.0}
    assert len(unused_loads(spark, path)) == 1


def test_a_version_is_published_once(spark, scratch):
    publish(spark, scratch, None, {"": "load=a"})
    with pytest.raises(VersionConflict):
        publish(spark, scratch, None, {"": "load=b"})
    assert newest(spark, scratch)["parts"] == {"": "load=a"}
    with pytest.raises(VersionConflict):
        put_new(spark, f"{scratch}/_versions/000000000001.json", "{}")


def test_a_response_without_codes_or_a_failed_write_keeps_the_catalogue(spark, scratch, monkeypatch):
    path = f"{scratch}/schemes"

    def refresh(body):
        refresh_catalog_snapshot(spark, spark.createDataFrame([(200, body)], "http_status int, body string"), path)

    def names():
        return [r.scheme_name for r in read_csv_table(spark, path, schemas.SCHEMES).collect()]

    refresh('[{"schemeCode": 1, "schemeName": "kept"}]')
    with pytest.raises(CatalogResponseError):
        refresh('[{"error": "busy"}]')
    with monkeypatch.context() as patch:
        patch.setattr("navlake.sinks.csv.publish", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            refresh('[{"schemeCode": 2, "schemeName": "new"}]')
    assert names() == ["kept"]
    refresh('[{"schemeCode": 2, "schemeName": "new"}]')
    assert names() == ["new"]


def test_names_follow_the_newest_version_and_resolve_navs(spark, scratch):
    merge_nav_rows(spark, table_path(scratch, "nav_history"), nav_rows(spark, 3, {1: 1.0, 2: 2.0}), buckets=4)
    live = [(1, dt.date(2024, 1, 2), 9.0, "live", dt.date(2024, 1, 9))]
    merge_nav_rows(spark, table_path(scratch, "nav_history"), spark.createDataFrame(live, schemas.NAV_HISTORY))
    replace_table(spark.createDataFrame([(1, "A")], schemas.SCHEMES), table_path(scratch, "schemes"))
    replace_table(spark.createDataFrame([], schemas.SCHEME_METADATA), table_path(scratch, "scheme_metadata"))
    record_status(spark, table_path(scratch, "historical_data_status"), spark.createDataFrame([(1, True)], STATUS), 4)
    for name in ("A", "B"):
        replace_table(spark.createDataFrame([(1, name)], schemas.SCHEMES), table_path(scratch, "schemes"))
        counts = {r.table_name: r["rows"] for r in register_tables(spark, scratch, "versions").collect()}
        assert counts == {"schemes": 1, "nav_history": 3, "scheme_metadata": 0, "historical_data_status": 1}
        assert spark.table("versions.schemes").first().scheme_name == name
    resolved = spark.sql("SELECT scheme_code, nav, kind FROM versions.resolved_nav ORDER BY 1").collect()
    assert [tuple(r) for r in resolved] == [(1, 9.0, "live"), (2, 2.0, "history")]
    assert read_table(spark, scratch, "nav_history").count() == 3
