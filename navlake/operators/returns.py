"""Trailing returns, rankings and the scheme groupings they are reported by."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.dates import date_lit, lookback_cutoff
from navlake.functions.returns import return_pct
from navlake.functions.text import category_label, fund_house_key
from navlake.operators.asof import window_endpoints

FIVE_YEARS = 1825


def trailing_returns(resolved: DataFrame, as_of, days: int = FIVE_YEARS) -> DataFrame:
    """Simple return of each scheme over [as_of - days, as_of].

    base is the NAV at the scheme's earliest date in the window, latest the
    NAV at its latest; ``return_percentage`` is NULL for a zero base. A
    young scheme is ranked on its shorter life and one that stopped
    reporting on its last NAV; schemes with no row in the window are absent.
    """
    ends = window_endpoints(resolved, lookback_cutoff(as_of, days), date_lit(as_of))
    return ends.withColumn("return_percentage", return_pct("base_nav", "latest_nav"))


def rank_top(returns: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest returns, NULLs last, ties to the lower scheme code."""
    return returns.orderBy(F.desc_nulls_last("return_percentage"), F.asc("scheme_code")).limit(k)


def scheme_categories(metadata: DataFrame) -> DataFrame:
    """One category per scheme: the greatest non-null category of its rows, trimmed.

    Schemes with no category are absent.
    """
    return (metadata.where(F.col("scheme_category").isNotNull())
            .groupBy("scheme_code")
            .agg(F.max("scheme_category").alias("scheme_category"))
            .select("scheme_code", category_label("scheme_category").alias("scheme_category")))


def scheme_houses(metadata: DataFrame) -> DataFrame:
    """Distinct ``(scheme_code, fund_house)`` pairs on the normalised house key.

    A scheme listed under several spellings belongs to every resulting key.
    """
    return (metadata.select("scheme_code", fund_house_key("fund_house").alias("fund_house"))
            .where(F.col("fund_house").isNotNull())
            .distinct())


def top_per_group(df: DataFrame, group: str, k: int, value: str = "return_percentage") -> DataFrame:
    """Rows ranked 1..k within each group by ``value`` descending, then code.

    ``row_number`` over a group with a ``<= k`` filter is planned as a
    per-partition group limit before the window, so each group keeps only
    ``k`` rows per task ahead of the sort.
    """
    w = Window.partitionBy(group).orderBy(F.desc(value), F.asc("scheme_code"))
    return (df.where(F.col(value).isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))
