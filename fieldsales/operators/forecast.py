"""Forecasting each rep's daily orders from the rep's recent level and the weekly pattern of all reps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN_DAYS = 28
HISTORY_DAYS = 56


def _forecast(daily: DataFrame, last_day: dt.date) -> DataFrame:
    """The ``SPAN_DAYS`` after ``last_day``, from the days up to it: a row per day and rep with an order before."""
    known = daily.where(F.col("report_date") <= F.lit(last_day))
    start = F.lit(last_day - dt.timedelta(days=HISTORY_DAYS))
    # A rep who started lately is averaged over the days since then, a week at least.
    reps = known.groupBy("salesperson").agg(
        F.greatest(F.datediff(F.lit(last_day), F.greatest(F.date_sub(F.min("report_date"), 1), start)), F.lit(7)).alias("days"),
        *[F.sum(F.when(F.col("report_date") > start, F.col(c)).otherwise(0)).cast("double").alias(c) for c in ("orders", "order_value")])
    recent = known.where(F.col("report_date") > start)
    totals = recent.agg(*[F.sum(c).cast("double").alias(f"all_{c}") for c in ("orders", "order_value")])
    weekday = F.dayofweek("report_date").alias("weekday")
    shares = recent.groupBy(weekday).agg(*[F.sum(c).cast("double").alias(f"{c}_on_day") for c in ("orders", "order_value")]).join(F.broadcast(totals))
    days = F.explode(F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=SPAN_DAYS))))
    ahead = reps.select("*", days.alias("report_date")).withColumn("weekday", F.dayofweek("report_date")).join(F.broadcast(shares), "weekday", "left")

    def expected(c: str):
        pattern = F.when(F.col(f"all_{c}") > 0, 7 * F.col(f"{c}_on_day") / F.col(f"all_{c}"))
        return F.greatest(F.coalesce(F.col(c) / F.col("days") * pattern, F.lit(0.0)), F.lit(0.0))

    return ahead.select("report_date", "salesperson", expected("orders").alias("orders_forecast"), expected("order_value").alias("value_forecast"))


def rep_order_forecast(orders: DataFrame, today: dt.date) -> DataFrame:
    """Forecasts for the four weeks after ``today``, and as a test for the four weeks up to it from earlier days alone."""
    daily = (orders.where("sales_rep != ''").groupBy("report_date", F.col("sales_rep").alias("salesperson"))
             .agg(F.count("*").alias("orders"), F.sum("order_value").cast("decimal(38,2)").alias("order_value")))
    test = _forecast(daily, today - dt.timedelta(days=SPAN_DAYS)).join(daily, ["report_date", "salesperson"], "left").select(
        "report_date", "salesperson", F.lit(True).alias("is_test"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("order_value", F.lit(0)).cast("decimal(38,2)").alias("order_value"), "orders_forecast", "value_forecast")
    ahead = _forecast(daily, today).select(
        "report_date", "salesperson", F.lit(False).alias("is_test"), F.lit(None).cast("long").alias("orders"),
        F.lit(None).cast("decimal(38,2)").alias("order_value"), "orders_forecast", "value_forecast")
    return test.unionByName(ahead)
