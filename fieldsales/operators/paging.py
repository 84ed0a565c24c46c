"""The pages the sales service hands out: newest timesheet entries, and order pages in feed order.

Both are per-day top-k with a rank filter, which Spark plans as a window
group limit, so each task keeps only its k best rows per day before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_SIZE = 25


def latest_visits(visits: DataFrame, offset: int = 0, length: int = PAGE_SIZE) -> DataFrame:
    """Entries ranked per day by timesheet id, newest first; ranks offset+1 to offset+length."""
    w = Window.partitionBy("report_date").orderBy(F.col("visit_id").desc())
    ranked = visits.withColumn("rank", F.row_number().over(w))
    return ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + length)) \
        .withColumn("rank", F.col("rank").cast("int"))


def page_orders(orders: DataFrame, page: int = 1, per_page: int = PAGE_SIZE) -> DataFrame:
    """Page ``page`` of each day's orders in feed order, with the day's total and last page number."""
    w = Window.partitionBy("report_date").orderBy("order_seq", "order_id")
    positioned = orders.withColumn("position", F.row_number().over(w))
    first, last = per_page * (page - 1) + 1, per_page * page
    page_rows = positioned.where(F.col("position").between(first, last))
    totals = orders.groupBy("report_date").agg(F.count("*").alias("page_total"))
    return (page_rows.join(totals, "report_date", "inner")
            .withColumn("position", F.col("position").cast("int"))
            .withColumn("last_page", F.ceil(F.col("page_total") / per_page).cast("int")))
