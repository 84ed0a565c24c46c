"""Which orders came from calls, the visited-name set behind that, and the day's rep roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCOPE = ("report_date",)


def visited_names(visits: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Each day's distinct stripped visited names ('' included) with their number of visits."""
    return visits.groupBy(*scope, "customer_name").agg(F.count_distinct("visit_id").alias("visits"))


def called_orders(visits: DataFrame, orders: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Orders whose stripped name equals no visited name of the day, whichever rep visited.

    Codes are ignored, so an order matched by code under another spelling is
    both visited and called.  Names compare exactly, '' included.
    """
    names = visits.select(*scope, "customer_name").distinct()
    return (orders.join(names, [*scope, "customer_name"], "left_anti")
            .withColumn("customer_called", F.col("customer_name")))


def rep_roster(matched: DataFrame, called: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Reps who get a summary row and a detail sheet, numbered in code-point order per day.

    Null reps are dropped; '' is a rep.  The window holds one day's reps only.
    """
    reps = (matched.select(*scope, F.col("sales_rep_final").alias("salesperson"))
            .unionByName(called.select(*scope, F.col("sales_rep").alias("salesperson")))
            .where(F.col("salesperson").isNotNull()).distinct())
    w = Window.partitionBy(*scope).orderBy("salesperson")
    return reps.withColumn("rep_position", F.row_number().over(w))
