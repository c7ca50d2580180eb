"""Exploration jobs: slices, one scheme's series, previews and completeness counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.operators.resolve import resolve_nav
from navlake.plans.sql import RESOLVED_NAV_CTE
from navlake.sources.tables import read_table


def year_slice(spark: SparkSession, root: str, year: int = 2009) -> DataFrame:
    """All resolved NAVs dated in one calendar year.

    The range predicate sits on a grouping key of the resolution, so
    Catalyst pushes it below the aggregation into the Parquet scan.
    """
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    nav = read_table(spark, root, "nav_history")
    return resolve_nav(nav).where((F.col("nav_date") >= F.lit(start)) & (F.col("nav_date") < F.lit(end)))


YEAR_SLICE_SQL = "WITH " + RESOLVED_NAV_CTE + """
SELECT scheme_code, nav_date, nav FROM resolved
WHERE nav_date >= DATE '2009-01-01' AND nav_date <= DATE '2009-12-31'
"""


def scheme_series(spark: SparkSession, root: str, scheme_code: int = 100037) -> DataFrame:
    """One scheme's resolved NAV series in date order (the data behind a price chart)."""
    nav = read_table(spark, root, "nav_history")
    return (resolve_nav(nav).where(F.col("scheme_code") == F.lit(scheme_code))
            .select("nav_date", "nav").orderBy("nav_date"))


SCHEME_SERIES_SQL = "WITH " + RESOLVED_NAV_CTE + """
SELECT nav_date, nav FROM resolved WHERE scheme_code = 100037 ORDER BY nav_date
"""


def non_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null values in each NAV table column (a NaN NAV counts as null); one row."""
    nav = read_table(spark, root, "nav_history")
    cols = []
    for name in nav.columns:
        c = F.col(name)
        value = F.when(~F.isnan(c), c) if name == "nav" else c
        cols.append(F.count(value).alias(name))
    return nav.agg(*cols)


NON_NULL_COUNTS_SQL = """
SELECT count(scheme_code) AS scheme_code, count(nav_date) AS nav_date,
       count(CASE WHEN NOT isnan(nav) THEN nav END) AS nav, count(kind) AS kind, count(fetched_on) AS fetched_on
FROM nav_history
"""


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` NAV rows as stored, in a fixed order (nulls first)."""
    nav = read_table(spark, root, "nav_history")
    order = [F.asc_nulls_first(c) for c in ("scheme_code", "nav_date", "fetched_on", "kind", "nav")]
    return nav.orderBy(*order).limit(n)


PREVIEW_SQL = """
SELECT * FROM nav_history
ORDER BY scheme_code NULLS FIRST, nav_date NULLS FIRST, fetched_on NULLS FIRST, kind NULLS FIRST, nav NULLS FIRST
LIMIT 5
"""


def scheme_range(spark: SparkSession, root: str, offset: int = 0, n: int = 10) -> DataFrame:
    """Catalogue schemes by position in code order: skip ``offset``, take ``n``."""
    return read_table(spark, root, "schemes").orderBy("scheme_code").offset(offset).limit(n)


SCHEME_RANGE_SQL = """
SELECT scheme_code, scheme_name FROM schemes ORDER BY scheme_code LIMIT 10 OFFSET 0
"""
