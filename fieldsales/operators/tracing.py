"""The latest visit before each order, whoever made it and however many days earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _latest_visits(orders: DataFrame, visits: DataFrame, order_key: str, visit_key: str) -> DataFrame:
    """Per key and order day, the latest visit up to that day (``key``, ``report_date``, ``visit``).

    Both sides are reduced to a row per key and day first, so even a shop with a large share of
    all orders has no more rows to put in order than there are days.
    """
    latest = (visits.where(F.col(visit_key) != "").groupBy(F.col(visit_key).alias("key"), "report_date")
              .agg(F.max(F.struct("report_date", "visit_id", "sales_rep")).alias("visit")))
    days = orders.where(F.col(order_key) != "").select(F.col(order_key).alias("key"), "report_date").distinct()
    both = latest.withColumn("ordered", F.lit(False)).unionByName(days.withColumn("ordered", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("key").orderBy("report_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("visit", F.max("visit").over(so_far)).where("ordered and visit is not null")
            .select("key", "report_date", "visit"))


def visit_before_order(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Cleaned orders with the shop's latest visit on or before their day, by shop code, else by shop name.

    A name counts only if no visit up to that day carries the order's code.  Of one day's visits the one with the largest id
    is the latest.
    """
    by_code = _latest_visits(orders, visits, "customer_code", "erp_code").select(
        F.col("key").alias("customer_code"), "report_date", F.col("visit").alias("code_visit"))
    by_name = _latest_visits(orders, visits, "customer_name", "customer_name").select(
        F.col("key").alias("customer_name"), "report_date", F.col("visit").alias("name_visit"))
    found = (orders.join(by_code, ["report_date", "customer_code"], "left").join(by_name, ["report_date", "customer_name"], "left")
             .withColumn("visit", F.coalesce("code_visit", "name_visit")))
    kind = (F.when(F.col("code_visit").isNotNull(), "code").when(F.col("name_visit").isNotNull(), "name").otherwise("none"))
    return found.select(
        "report_date", "order_id", "sales_rep", "order_value", kind.alias("matched_by"), F.col("visit.visit_id").alias("visit_id"),
        F.col("visit.report_date").alias("visit_date"), F.col("visit.sales_rep").alias("visit_rep"),
        F.datediff("report_date", "visit.report_date").alias("days_since_visit"))
