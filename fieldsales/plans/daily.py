"""The daily report as a multi-output job, and the mailing step on its own.

``run_daily_report`` computes, for every requested day, the per-rep summary,
the detail listings, the fixed-width text and the HTML digest, writes each to
its own day-partitioned table under an output folder, and returns the stored
summary.  Each requested day is replaced as a whole; days not requested are
left untouched.  The cleaned inputs and the summary feed several outputs, so
they are persisted for the duration of the run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType)

from fieldsales.functions import format_money, rep_key
from fieldsales.operators import calls, detail, ledger, match, render, requests, summary
from fieldsales.operators.clean import clean_orders, clean_visits
from fieldsales.session import materialize
from fieldsales.sources import scans
from fieldsales.sources.landed import spread_for_parsing
from fieldsales.sources.sinks import read_partitioned, write_days, write_documents

SUMMARY_SCHEMA = StructType([
    StructField("report_date", DateType()), StructField("salesperson", StringType()),
    StructField("customers_visited", LongType()), StructField("order_value_from_visits", DecimalType(28, 2)),
    StructField("customers_called", LongType()), StructField("order_value_from_calls", DecimalType(28, 2)),
])

REP_ROWS_SCHEMA = StructType([
    StructField("report_date", DateType()), StructField("rep_key", StringType()),
    StructField("salesperson", StringType()), StructField("row_idx", IntegerType()),
    StructField("row_kind", StringType()), StructField("cell_1", StringType()),
    StructField("cell_2", StringType()), StructField("quantity", DecimalType(18, 4)),
    StructField("unit_cost", DecimalType(18, 4)), StructField("line_value", StringType()),
])

SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]


def write_summary_table(summary_df: DataFrame, path: str, days: DataFrame | None = None) -> DataFrame:
    """Store the per-rep summary partitioned by day, replacing exactly ``days``; returns it read back."""
    write_days(summary_df.select(*SUMMARY_COLUMNS), path, days)
    return read_summary_table(summary_df.sparkSession, path)


def read_summary_table(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, SUMMARY_SCHEMA)


def write_rep_rows(rows: DataFrame, path: str, days: DataFrame | None = None) -> DataFrame:
    """Store detail rows under ``report_date=<day>/rep_key=<key>/``, replacing each written day's whole folder.

    Two reps may share a key; their rows stay apart by salesperson.  Within a
    folder rows are stored in salesperson, then row order.
    """
    keyed = rows.withColumn("rep_key", rep_key("salesperson"))
    write_days(keyed.select(*REP_ROWS_SCHEMA.fieldNames()), path, days, sub_partitions=["rep_key"],
               sort_within=["salesperson", "row_idx"])
    return read_rep_rows(rows.sparkSession, path)


def read_rep_rows(spark: SparkSession, path: str) -> DataFrame:
    # An empty key is stored as the null partition; the key is never null otherwise.
    return read_partitioned(spark, path, REP_ROWS_SCHEMA).withColumn(
        "rep_key", F.coalesce(F.col("rep_key"), F.lit("")))


def detail_rows(visits: DataFrame, orders: DataFrame, items: DataFrame, matched: DataFrame | None = None,
                called: DataFrame | None = None) -> DataFrame:
    """Every roster rep's detail listing for the days present in the inputs.

    ``matched`` (rep grain) and ``called`` may be passed when the caller
    already built them for the summary.
    """
    matched = matched if matched is not None else match.match_fallback(visits, orders, grain="rep")
    called = called if called is not None else calls.called_orders(visits, orders)
    # The ledger feeds several steps below; write it once.
    entries = materialize(ledger.customer_ledger(matched, called, orders), "ledger")
    placed = detail.place_orders(entries, items)
    offsets = detail.report_row_offsets(ledger.customer_position(entries), placed)
    return detail.report_rows(offsets, placed, items)


def digest_documents(summary_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Digest per requested day from a summary: KPI totals, currency label and the HTML body."""
    tables = render.render_html_table(summary_df, requests_df.select("report_date"))
    digest = render.render_digest(summary.kpi_totals(summary_df), tables, requests_df)
    return digest.select(
        "report_date", "total_customers", F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        "currency", F.concat_ws(" ", "currency", format_money(F.col("total_revenue"))).alias("revenue_label"),
        "html", "day_label", "customers_text", "revenue_text")


def digest_from_saved_summary(spark: SparkSession, summary_path: str, requests_df: DataFrame,
                              digest_path: str) -> DataFrame:
    """The mailing step alone: read a stored summary, total the KPIs and write one digest per day."""
    stored = read_summary_table(spark, summary_path)
    docs = digest_documents(stored, requests_df)
    write_documents(docs, digest_path, "html", requests_df)
    return docs


def run_daily_report(order_feed: DataFrame, visit_feed: DataFrame, order_details: DataFrame,
                     requests_df: DataFrame, out_dir: str) -> DataFrame:
    """Run the whole report for every requested day and return the stored summary.

    Outputs under ``out_dir``: ``summary`` and ``rep_rows`` (day partitioned,
    each run day replaced whole), ``text`` (one fixed-width summary per day
    with data), ``digest`` (one HTML document per requested day) and
    ``quarantine`` (unreadable order-detail documents of the run days).
    """
    spark = order_feed.sparkSession
    days = requests_df.select("report_date").distinct()
    orders = requests.requested_orders(requests_df, clean_orders(order_feed, keep=("country_id", "workflow_id")))
    orders = orders.drop("country_id", "workflow_id").persist(StorageLevel.MEMORY_AND_DISK)
    visits = clean_visits(visit_feed).join(days, "report_date", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    docs = scans.classify_documents(spread_for_parsing(order_details.join(days, "report_date", "left_semi")))
    try:
        matched = match.match_fallback(visits, orders, grain="rep")
        summary_df = summary.rep_summary(matched, calls.called_orders(visits, orders)).persist(
            StorageLevel.MEMORY_AND_DISK)
        stored = write_summary_table(summary_df, f"{out_dir}/summary", days)
        write_rep_rows(detail_rows(visits, orders, scans.document_lines(docs)), f"{out_dir}/rep_rows", days)
        write_documents(render.render_text(summary_df), f"{out_dir}/text", "document", days)
        write_documents(digest_documents(summary_df, requests_df), f"{out_dir}/digest", "html", days)
        write_days(scans.document_rejects(docs), f"{out_dir}/quarantine", days)
        summary_df.unpersist()
    finally:
        orders.unpersist()
        visits.unpersist()
    return stored
