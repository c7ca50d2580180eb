"""Simulated outcomes against exact binomial chances, and the change feed against the merged table."""

from math import comb

import pytest
from pyspark.sql import functions as F

from navlake.operators.resolve import merge_loads
from navlake.plans.feed import nav_change_feed, nav_changes, read_changes
from navlake.plans.strategies import loss_risk, monthly_growth
from navlake.sources.tables import read_table


def test_chances_of_a_loss_match_the_binomial_distribution(spark):
    past = {1: [1.0], 2: [0.99], 3: [1.01, 1 / 1.01], 4: [1.02, 1.02, 0.97]}
    rows = [(code, g) for code, growths in past.items() for g in growths]
    found = {r.scheme_code: r for r in loss_risk(spark.createDataFrame(rows, "scheme_code long, growth double")).collect()}
    assert [(found[k].months, found[k].loss_chance) for k in (1, 2)] == [(1, 0.0), (1, 1.0)]
    assert found[1].poor_outcome == 1 and found[2].poor_outcome == pytest.approx(0.99 ** 60)
    below_half = sum(comb(60, k) for k in range(30)) / 2 ** 60
    assert found[3].loss_chance == pytest.approx(below_half, abs=0.02)

    chances = {1.02 ** k * 0.97 ** (60 - k): comb(60, k) * (2 / 3) ** k * (1 / 3) ** (60 - k) for k in range(61)}
    assert found[4].loss_chance == pytest.approx(sum(p for v, p in chances.items() if v < 1), abs=0.02)
    poor = found[4].poor_outcome
    assert sum(p for v, p in chances.items() if v < poor * (1 - 1e-9)) <= 0.12
    assert sum(p for v, p in chances.items() if v <= poor * (1 + 1e-9)) >= 0.08


def test_growth_needs_two_months_in_a_row(spark):
    nav = spark.sql("""SELECT 1L AS scheme_code, CAST(d AS date) AS nav_date, CAST(v AS double) AS nav
                       FROM VALUES ('2024-01-05', 9), ('2024-01-31', 10), ('2024-02-02', 11), ('2024-04-01', 12), ('2024-05-01', 6), ('2024-05-02', 0) t(d, v)""")
    assert [(r.month.month, r.growth) for r in monthly_growth(nav).orderBy("month").collect()] == [(2, 1.1), (5, 0.5)]


def test_changes_add_up_to_the_merged_table(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    changes = nav_change_feed(spark, root, f"{scratch}/feed")
    now = changes.groupBy("scheme_code", "nav_date").agg(F.max_by("new_nav", "changed_on").alias("nav")).where("nav IS NOT NULL")
    merged = merge_loads(read_table(spark, root, "nav_history")).select("scheme_code", "nav_date", "nav")
    assert now.exceptAll(merged).isEmpty() and merged.exceptAll(now).isEmpty()
    days = [r[0] for r in changes.select("changed_on").distinct().orderBy("changed_on").collect()]
    later = read_changes(spark, f"{scratch}/feed", after=days[0])
    assert later.count() == changes.where(F.col("changed_on") > days[0]).count() > 0


def test_changes_move_the_loaded_values_once(spark):
    nav = spark.sql("""SELECT 1L AS scheme_code, CAST(d AS date) AS nav_date, CAST(v AS double) AS nav, k AS kind, CAST(f AS date) AS fetched_on
                       FROM VALUES ('2024-01-05', 9, 'history', '2024-01-06'), ('2024-01-05', 8, 'live', '2024-01-07'),
                                   ('2024-01-04', 7, 'history', '2024-01-06'), ('2024-01-05', 6, 'history', '2024-01-08') t(d, v, k, f)""")
    changes = nav_changes(nav)
    assert [(r.changed_on.day, r.nav_date.day, r.change, r.new_nav) for r in changes.orderBy("changed_on", "nav_date").collect()] == [
        (6, 4, "insert", 7), (6, 5, "insert", 9), (7, 5, "update", 8), (8, 4, "delete", None), (8, 5, "update", 6)]
    plan = nav_changes(nav)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
