"""Continuous ingest of landed orders, timesheet entries and order-detail documents.

Each job reads a landing folder as a stream, drops repeated landings and
appends to day-partitioned Parquet tables through Spark's file sink.  The
sink's commit log and the query checkpoint make every batch land exactly
once: a restarted query resumes after the last committed batch, and a batch
that failed half-way is written again without leaving its first attempt
visible.  Read the tables back with ``spark.read.parquet`` on the table
folder, which honours the commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsales.sources import scans
from fieldsales.streaming.landing import drop_repeated_landings, read_landing_stream, run, start_options


def _append_by_day(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool,
                   interval: str, name: str):
    writer = (stream.writeStream.format("parquet").outputMode("append").partitionBy("report_date")
              .queryName(name).option("path", out_dir))
    return start_options(writer, checkpoint_dir, available_now, interval).start()


def ingest_orders(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, interval: str = "1 minute",
                  max_files_per_trigger: int | None = None):
    """Append each landed order once to the typed order table under ``out_dir``.

    Rows have the typed order layout of a batch scan; with an available-now
    trigger the call returns once every landed file is ingested.
    """
    landed = read_landing_stream(spark, landing_dir, "order_feed", max_files_per_trigger)
    typed = scans.order_layout(drop_repeated_landings(landed, "id", "landed_at"))
    query = _append_by_day(typed.select(*scans.ORDER_COLUMNS), out_dir, checkpoint_dir, available_now,
                           interval, "ingest_orders")
    return run(query) if available_now else query


def ingest_visits(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, interval: str = "1 minute",
                  max_files_per_trigger: int | None = None):
    """Append each landed timesheet entry once to the typed visit table under ``out_dir``."""
    landed = read_landing_stream(spark, landing_dir, "visit_feed", max_files_per_trigger)
    typed = scans.visit_layout(drop_repeated_landings(landed, "timesheet_id", "landed_at"))
    query = _append_by_day(typed.select(*scans.VISIT_COLUMNS), out_dir, checkpoint_dir, available_now,
                           interval, "ingest_visits")
    return run(query) if available_now else query


def ingest_details(spark: SparkSession, landing_dir: str, lines_dir: str, quarantine_dir: str,
                   checkpoint_dir: str, available_now: bool = True,
                   interval: str = "1 minute", max_files_per_trigger: int | None = None):
    """Parse fetched order-detail documents as they arrive.

    Readable documents append their lines to ``lines_dir``; unreadable ones
    append one row each to ``quarantine_dir`` and never stop the stream.  The
    two tables are fed by two queries over the same landing folder, each with
    its own checkpoint under ``checkpoint_dir`` and its own exactly-once sink.
    """
    def documents():
        landed = read_landing_stream(spark, landing_dir, "order_details", max_files_per_trigger)
        unique = drop_repeated_landings(landed, "order_id", "fetched_at")
        return scans.classify_documents(unique)

    lines = scans.document_lines(documents(), collapse_copies=False).select(*scans.ITEM_COLUMNS)
    rejects = scans.document_rejects(documents(), collapse_copies=False).select(*scans.REJECT_COLUMNS)
    queries = [_append_by_day(lines, lines_dir, f"{checkpoint_dir}/lines", available_now, interval,
                              "ingest_detail_lines"),
               _append_by_day(rejects, quarantine_dir, f"{checkpoint_dir}/quarantine", available_now, interval,
                              "ingest_detail_quarantine")]
    if available_now:
        for q in queries:
            run(q)
    return queries
