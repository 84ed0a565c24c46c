"""Records from the service's response pages.

The service answers a request with one page at a time: a JSON document whose ``data`` array
holds the records.  Pages are landed as they came, one row each: ``report_date``, ``page`` (from 1) and ``body``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.operators.sequence import blockwise_running_sum

ORDER_PAGE = "data array<struct<id: bigint, sales_rep: string, customer_name: string, customer_code: string, balance: string>>"
VISIT_PAGE = "data array<struct<timesheet_id: bigint, rep_name: string, shop_name: string, erp_code: string, timespent: string>>"
BLOCK = 1024


def page_records(pages: DataFrame, schema: str) -> DataFrame:
    """The records of all pages with ``report_date`` and their ``position`` in the day, from 1 and across pages.

    A page landed twice counts once, whatever the size of the pages.  A page without ``data`` gives no rows.  A page or record
    that does not fit the schema, or a record without its id, fails the job.
    """
    page = F.from_json("body", schema, {"mode": "FAILFAST"})
    read = pages.select("report_date", "page", page.alias("_page")).where(
        F.assert_true(F.col("_page").isNotNull(), F.lit("landed page without a document")).isNull())
    records = read.select("report_date", "page", F.posexplode("_page.data").alias("_place", "_record"))
    records = records.select("report_date", "page", "_place", "_record.*").distinct()
    key = records.columns[3]
    records = records.where(F.assert_true(F.col(key).isNotNull(), F.lit(f"landed record without {key}")).isNull())
    sizes = records.groupBy("report_date", "page").agg(F.count("*").alias("_size"))
    before = blockwise_running_sum(sizes, ["report_date"], ["page"], F.floor(F.col("page") / BLOCK), F.col("_size"), "_before", inclusive=False)
    return (records.join(before.drop("_size"), ["report_date", "page"])
            .withColumn("position", (F.col("_before") + F.col("_place") + 1).cast("int")).drop("page", "_place", "_before"))


def ingest_pages(order_pages: DataFrame, visit_pages: DataFrame) -> DataFrame:
    """Orders and timesheet entries from their pages in one layout; values stay as the service wrote them."""
    none = F.lit(None).cast("string")
    orders = page_records(order_pages, ORDER_PAGE).select(
        F.lit("orders").alias("source"), "report_date", "position", F.col("id").alias("record_id"), F.col("sales_rep").alias("rep"),
        F.col("customer_name").alias("shop_name"), F.col("customer_code").alias("shop_code"), "balance", none.alias("timespent"))
    visits = page_records(visit_pages, VISIT_PAGE).select(
        F.lit("visits").alias("source"), "report_date", "position", F.col("timesheet_id").alias("record_id"), F.col("rep_name").alias("rep"),
        "shop_name", F.col("erp_code").alias("shop_code"), none.alias("balance"), "timespent")
    return orders.unionByName(visits)
