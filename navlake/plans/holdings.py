"""What investors' fund units are worth, and what their sales gained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.dates import date_lit
from navlake.operators import asof
from navlake.plans import REPORT_DATE


def value_holdings(purchases: DataFrame, resolved: DataFrame, as_of=REPORT_DATE) -> DataFrame:
    """Per customer: purchases, schemes, invested, current_value and gain_percent.

    ``purchases`` has customer, scheme_code, bought_on and amount. Units are bought at the scheme's
    first NAV above zero from that day on, up to ``as_of``; a purchase
    without one is left out. ``resolved`` has one NAV per scheme and date.
    """
    resolved = resolved.where(F.col("nav_date") <= date_lit(as_of))
    bought = asof.with_point(purchases, resolved.where("nav > 0"), "bought_on", later=True)
    latest = asof.latest_nav(resolved).select("scheme_code", F.col("nav").alias("latest"))
    # One row per customer and scheme first, so that schemes needn't be counted as distinct values later.
    per_scheme = (bought.groupBy("customer", "scheme_code")
                  .agg(F.count("*").alias("purchases"), F.sum("amount").alias("invested"), F.sum(F.col("amount") / F.col("nav")).alias("units"))
                  .join(latest, "scheme_code"))
    total = per_scheme.groupBy("customer").agg(
        F.sum("purchases").alias("purchases"), F.count("*").alias("schemes"), F.sum("invested").alias("invested"),
        F.sum(F.col("units") * F.col("latest")).alias("current_value"))
    return total.withColumn("gain_percent", (F.col("current_value") - F.col("invested")) / F.col("invested") * 100)


def realised_gains(trades: DataFrame, resolved: DataFrame, bins: int = 1024) -> DataFrame:
    """Per sale: proceeds, cost and gain, with the oldest units sold first.

    ``trades`` has trade_id (unique), customer, scheme_code, traded_on, amount and sale. The price is the
    scheme's last NAV up to that day; trades without one above zero are left out. A sale of more than is held takes what is left.

    Units are numbered in the order in which they were bought, which is also that in which they are sold. A sale
    costs what was paid up to its last unit, less what was paid up to its first. All running sums are
    taken within a day or a range of units, then over those, so no customer's trades have to meet in one task.
    """
    holder = ["customer", "scheme_code"]
    bought, paid = (F.when(F.col("sale"), 0.0).otherwise(F.col(c)) for c in ("units", "amount"))
    in_day = Window.partitionBy(*holder, "traded_on").orderBy("trade_id")
    up_to, earlier = (in_day.rowsBetween(Window.unboundedPreceding, k) for k in (0, -1))
    rows = (asof.with_point(trades, resolved, "traded_on", later=False).where("nav > 0")
            .withColumn("units", F.col("amount") / F.col("nav"))
            .withColumn("net", F.sum(F.when(F.col("sale"), -F.col("units")).otherwise(F.col("units"))).over(up_to))
            .withColumn("bought", F.sum(bought).over(up_to)).withColumn("paid", F.sum(paid).over(up_to))
            .withColumn("lowest", F.min("net").over(earlier)))

    days = rows.groupBy(*holder, "traded_on").agg(
        F.max_by("net", "trade_id").alias("day_net"), F.min("net").alias("day_lowest"),
        F.max("bought").alias("day_bought"), F.max("paid").alias("day_paid"))
    past = Window.partitionBy(*holder).orderBy("traded_on").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(f"day_{c}").over(past), F.lit(0.0)).alias(f"{c}_before")
    days = (days.select("*", before("net"), before("bought"), before("paid"), F.sum("day_bought").over(Window.partitionBy(*holder)).alias("all_bought"))
            .withColumn("lowest_before", F.min(F.col("net_before") + F.col("day_lowest")).over(past))
            .drop("day_net", "day_lowest", "day_bought", "day_paid"))
    # Had customers sold all they asked for, they would hold the net sum. Each new low below zero is what couldn't be sold.
    rows = (rows.join(days, [*holder, "traded_on"])
            .withColumn("missing", F.least(F.lit(0.0), "lowest_before", F.col("net_before") + F.col("lowest")))
            .withColumn("held", F.greatest(F.lit(0.0), F.col("net_before") + F.col("net") + F.col("units") - F.col("missing")))
            .withColumn("taken", F.least("units", "held"))
            .withColumn("bought", F.col("bought_before") + F.col("bought")).withColumn("paid", F.col("paid_before") + F.col("paid")))

    first = F.col("bought") - F.col("held")
    sale = F.struct("trade_id", "traded_on", (F.col("taken") * F.col("nav")).alias("proceeds"))
    lots = rows.where("NOT sale").select(
        *holder, "all_bought", (F.col("bought") - F.col("units")).alias("unit"), F.lit(0).alias("sign"), F.lit(None).cast(rows.select(sale).schema[0].dataType).alias("sold"),
        F.struct((F.col("bought") - F.col("units")).alias("unit"), (F.col("paid") - F.col("amount")).alias("paid"), F.col("nav").alias("price")).alias("lot"))
    ends = (rows.where("sale").select(*holder, "all_bought", sale.alias("sold"), F.explode(F.array(
        F.struct(first.alias("unit"), F.lit(-1).alias("sign")), F.struct((first + F.col("taken")).alias("unit"), F.lit(1).alias("sign")))).alias("end"))
        .select(*holder, "all_bought", "end.unit", "end.sign", "sold", F.lit(None).cast(lots.schema["lot"].dataType).alias("lot")))
    points = lots.unionByName(ends).withColumn("bin", F.when(F.col("all_bought") > 0, F.floor(F.col("unit") / F.col("all_bought") * bins)).otherwise(0))
    in_bin = Window.partitionBy(*holder, "bin").orderBy("unit", F.abs("sign")).rowsBetween(Window.unboundedPreceding, 0)
    lower = Window.partitionBy(*holder).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = (points.groupBy(*holder, "bin").agg(F.max("lot").alias("last_lot"))
               .select(*holder, "bin", F.last("last_lot", ignorenulls=True).over(lower).alias("carried")))
    lot = F.coalesce(F.last("lot", ignorenulls=True).over(in_bin), F.col("carried"))
    costs = (points.join(carried, [*holder, "bin"]).withColumn("lot", lot).where("sold IS NOT NULL")
             .withColumn("cost", F.coalesce(F.col("lot.paid") + (F.col("unit") - F.col("lot.unit")) * F.col("lot.price"), F.lit(0.0)))
             .groupBy(*holder, "sold").agg(F.sum(F.col("sign") * F.col("cost")).alias("cost")))
    return costs.select("sold.trade_id", *holder, "sold.traded_on", "sold.proceeds", "cost", (F.col("sold.proceeds") - F.col("cost")).alias("gain"))
