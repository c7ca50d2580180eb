"""Catalogue snapshot, CSV export and table registration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake import schemas
from navlake.session import fresh_folder, work_root
from navlake.sinks.csv import read_csv_table, replace_csv_table, write_csv_table
from navlake.sources.catalog import CatalogResponseError, catalog_rows, parse_catalog_pages
from navlake.sources.tables import read_table, table_path
from navlake.versions import LOADS, newest


def export_csv_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the catalogue as headered CSV and return it as read back with the declared schema."""
    path = f"{out or fresh_folder(spark, 'csv')}/schemes"
    write_csv_table(read_table(spark, root, "schemes"), path)
    return read_csv_table(spark, path, schemas.SCHEMES)


EXPORT_CSV_TABLES_SQL = "SELECT scheme_code, scheme_name FROM schemes"


def refresh_catalog_snapshot(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Replace the stored catalogue at ``path`` from response pages ``(http_status, body)``.

    All pages must be usable (status 200, a JSON array) and together hold
    at least one scheme with an integer code; otherwise ``CatalogResponseError`` is raised.
    Pages are parsed in parallel and only counts reach the Spark driver for the
    check. The snapshot is written as headered CSV beside the old one, which
    stays in place until the new one is complete, and returned as read back.
    """
    parsed = parse_catalog_pages(pages).persist()
    try:
        check = parsed.agg(F.count(F.when(~F.col("usable"), 1)).alias("bad"), F.count("*").alias("pages")).first()
        schemes = catalog_rows(parsed).count()
        if check["bad"] > 0 or schemes == 0:
            raise CatalogResponseError(f"catalogue response unusable (pages={check['pages']}, failed={check['bad']}, "
                                       f"schemes={schemes}); stored snapshot kept")
        replace_csv_table(catalog_rows(parsed), path)
    finally:
        parsed.unpersist()
    return read_csv_table(spark, path, schemas.SCHEMES)


RESOLVED_NAV_VIEW = """
SELECT scheme_code, nav_date, best.nav AS nav, IF(best.is_history, 'history', 'live') AS kind, best.fetched_on AS fetched_on
FROM (SELECT scheme_code, nav_date, max(named_struct('fetched_on', fetched_on, 'is_history', kind = 'history', 'nav', nav)) AS best
      FROM {database}.nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND abs(nav) < double('infinity')
      GROUP BY scheme_code, nav_date)"""


def register_tables(spark: SparkSession, root: str, database: str = "navlake") -> DataFrame:
    """Create the database and register the stored tables so they can be queried by name.

    ``nav_history`` has the stored rows, of which there can be several for one
    date; ``resolved_nav`` has one NAV per scheme and date. Idempotent; names
    registered for another folder, or for an earlier version of a table, are switched to
    the newest one under ``root``. Returns each stored table with its row count, read through the catalogue.
    """
    location = f"{work_root(spark)}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} COMMENT 'Fund NAV tables' LOCATION '{location}'")
    names = ["schemes", "nav_history", "scheme_metadata", "historical_data_status"]
    for name in names:
        path = table_path(root, name)
        version = newest(spark, path)
        folder = f"{path}/{LOADS}/{{{','.join(version['parts'].values())}}}" if version else path
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.TABLES[name].fields)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM parquet.`{folder}`")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.resolved_nav AS {RESOLVED_NAV_VIEW.format(database=database)}")
    counts = [spark.table(f"{database}.{n}").agg(F.count("*").alias("rows")).select(
        F.lit(n).alias("table_name"), "rows") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
