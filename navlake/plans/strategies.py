"""What investment rules would have brought, and what a scheme's past says about its future."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.functions.dates import date_lit
from navlake.functions.returns import return_pct
from navlake.operators.asof import with_point
from navlake.operators.resolve import resolve_nav
from navlake.operators.returns import top_per_group
from navlake.operators.series import month_end
from navlake.plans.sql import RESOLVED_NAV_CTE
from navlake.session import ship_by_value
from navlake.sources.tables import read_table


def quarter_end(day: Column | str) -> Column:
    """The last day of the calendar quarter of ``day``."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def backtest_winners(resolved: DataFrame, last, picks: int = 10, days: int = 365) -> DataFrame:
    """Per quarter end up to ``last``: the next quarter's average gain of the past winners and of all schemes.

    Winners are the ``picks`` schemes that rose most in the ``days`` before. A scheme takes part if it
    published in the quarter and had a NAV above zero at both ends of those days. The values show what 100 became.
    """
    quarters = resolved.select("scheme_code", quarter_end("nav_date").alias("quarter_end")).distinct().where(F.col("quarter_end") <= date_lit(last))
    end = F.col("quarter_end")
    looked_up = quarters.select("*", F.posexplode(F.array(F.date_sub(end, days), end, quarter_end(F.date_add(end, 1)))).alias("k", "day"))
    before, now, after = (F.max(F.when(F.col("k") == k, F.col("nav"))).alias(name) for k, name in enumerate(("before", "now", "after")))
    candidates = (with_point(looked_up, resolved, "day", later=False).groupBy("quarter_end", "scheme_code").agg(before, now, after)
                  .where("before > 0 AND now > 0")
                  .select("quarter_end", "scheme_code", return_pct("before", "now").alias("rise"), return_pct("now", "after").alias("gain")))
    everyone = candidates.groupBy("quarter_end").agg(F.count("*").alias("candidates"), F.avg("gain").alias("all_gain"))
    winners = top_per_group(candidates, "quarter_end", picks, "rise").groupBy("quarter_end").agg(F.avg("gain").alias("picked_gain"))
    # One row per quarter is left, so a window over all of them is small.
    so_far = Window.orderBy("quarter_end").rowsBetween(Window.unboundedPreceding, 0)
    value = lambda gain: (100 * F.product(1 + F.col(gain) / 100).over(so_far)).alias(gain.replace("gain", "value"))
    return everyone.join(winners, "quarter_end").select("quarter_end", "candidates", "picked_gain", "all_gain", value("picked_gain"), value("all_gain"))


def winners_backtest(spark: SparkSession, root: str, last="2026-09-30") -> DataFrame:
    """Does buying last year's ten best schemes every quarter beat holding all?"""
    return backtest_winners(resolve_nav(read_table(spark, root, "nav_history")), last)


WINNERS_BACKTEST_SQL = "WITH " + RESOLVED_NAV_CTE + """,
quarters AS (
    SELECT DISTINCT scheme_code, CAST(last_day(date_trunc('quarter', nav_date) + INTERVAL 2 MONTH) AS DATE) AS q FROM resolved
),
wanted AS (
    SELECT scheme_code, q, unnest([0, 1, 2]) AS k, unnest([q - 365, q, CAST(last_day(q + INTERVAL 3 MONTH) AS DATE)]) AS day
    FROM quarters WHERE q <= DATE '2026-09-30'
),
found AS (SELECT w.*, r.nav FROM wanted w ASOF JOIN resolved r ON r.scheme_code = w.scheme_code AND w.day >= r.nav_date),
ends AS (
    SELECT scheme_code, q, max(nav) FILTER (k = 0) AS a, max(nav) FILTER (k = 1) AS b, max(nav) FILTER (k = 2) AS c FROM found GROUP BY 1, 2
),
ranked AS (
    SELECT q, (c - b) / b * 100 AS gain, row_number() OVER (PARTITION BY q ORDER BY (b - a) / a * 100 DESC, scheme_code) AS place
    FROM ends WHERE a > 0 AND b > 0
),
averages AS (SELECT q, count(*) AS candidates, avg(gain) FILTER (place <= 10) AS picked, avg(gain) AS everyone FROM ranked GROUP BY 1)
SELECT q AS quarter_end, candidates, picked AS picked_gain, everyone AS all_gain,
       100 * product(1 + picked / 100) OVER (ORDER BY q) AS picked_value, 100 * product(1 + everyone / 100) OVER (ORDER BY q) AS all_value
FROM averages
"""


def monthly_growth(resolved: DataFrame) -> DataFrame:
    """(scheme_code, month, growth): the last NAV of each month over that of the month before, where both are above zero."""
    ends = month_end(resolved.where("nav > 0"))
    before = Window.partitionBy("scheme_code").orderBy("month")
    growth = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.col("nav") / F.lag("nav").over(before))
    return ends.select("scheme_code", "month", growth.alias("growth")).where("growth IS NOT NULL")


def simulated_outcomes(growths: np.ndarray, months: int, runs: int, seed: int) -> np.ndarray:
    """Sorted products of ``months`` growths drawn at random, ``runs`` times."""
    draw = np.random.default_rng(seed)
    outcomes = np.ones(runs)
    for _ in range(months):
        outcomes *= growths[draw.integers(0, len(growths), runs)]
    return np.sort(outcomes)


def loss_risk(growth: DataFrame, months: int = 60, runs: int = 20_000) -> DataFrame:
    """Per scheme: the chance that ``months`` months like the past ones end in a loss, and an outcome that one in ten falls below.

    With 20,000 runs the chance is off by 0.02 in fewer than one of ten million schemes. Draws follow from the scheme code, so
    reruns agree.
    """
    ship_by_value(__name__)

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for code, growths in zip(batch["scheme_code"], batch["growths"]):
                outcomes = simulated_outcomes(np.asarray(growths, float), months, runs, int(code) % (1 << 63))
                # A product that should be exactly 1 may be rounded below it.
                rows.append((code, len(growths), np.searchsorted(outcomes, 1 - 1e-12) / runs, outcomes[runs // 10]))
            yield pd.DataFrame(rows, columns=["scheme_code", "months", "loss_chance", "poor_outcome"])

    past = growth.groupBy("scheme_code").agg(F.array_sort(F.collect_list("growth")).alias("growths"))
    return past.mapInPandas(estimate, "scheme_code long, months long, loss_chance double, poor_outcome double")


def five_year_loss_risk(spark: SparkSession, root: str) -> DataFrame:
    """How likely each scheme is to lose money over five years, if its future months are like its past ones."""
    return loss_risk(monthly_growth(resolve_nav(read_table(spark, root, "nav_history"))))
