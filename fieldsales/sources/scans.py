"""Scans of landed records into typed tables, and of order-detail documents into lines.

Landed order and visit records keep their feed position (``feed_seq``) as the
sequence that decides list order downstream.  Order-detail documents are JSON
text; readable ones are flattened into one row per line, unreadable ones are
set aside with their order id so every other order keeps its lines.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fieldsales import schemas
from fieldsales.sources.landed import require_filled, spread_for_parsing

ORDER_COLUMNS = ["report_date", "order_seq", "order_id", "sales_rep", "customer_name", "customer_code",
                 "balance", "total_value", "amount_paid", "stage", "entry_time", "landed_at",
                 "country_id", "workflow_id"]

VISIT_COLUMNS = ["report_date", "visit_seq", "visit_id", "rep_name", "shop_name", "erp_code",
                 "timespent", "landed_at"]

ITEM_COLUMNS = ["report_date", "order_id", "item_seq", "product_id", "product_desc", "sold_qty",
                "unit_cost"]

REJECT_COLUMNS = ["report_date", "order_id", "fetched_at", "body_length"]


def order_layout(order_feed: DataFrame) -> DataFrame:
    """Landed order records in the typed order layout, copies kept (row by row, so streams can use it)."""
    df = require_filled(order_feed, schemas.REQUIRED["order_feed"])
    return df.select(F.col("report_date"), F.col("feed_seq").alias("order_seq"),
                     F.col("id").alias("order_id"), "sales_rep", "customer_name", "customer_code",
                     "balance", "total_value", "amount_paid", "stage", "entry_time", "landed_at",
                     "country_id", "workflow_id")


def visit_layout(visit_feed: DataFrame) -> DataFrame:
    """Landed timesheet entries in the typed visit layout, copies kept."""
    df = require_filled(visit_feed, schemas.REQUIRED["visit_feed"])
    return df.select(F.col("report_date"), F.col("feed_seq").alias("visit_seq"),
                     F.col("timesheet_id").alias("visit_id"), "rep_name", "shop_name", "erp_code",
                     "timespent", "landed_at")


def typed_orders(order_feed: DataFrame) -> DataFrame:
    """One row per distinct landed order record, in the typed order layout."""
    return order_layout(order_feed).distinct()


def typed_visits(visit_feed: DataFrame) -> DataFrame:
    """One row per distinct landed timesheet entry, in the typed visit layout."""
    return visit_layout(visit_feed).distinct()


def _detail_entries_udf():
    """Build the line extractor from nested functions only.

    Nested functions travel to the Python workers by value, so executors
    need nothing of this package installed to run it.
    """
    fields = list(schemas.DETAIL_ENTRY.fieldNames())

    def as_text(value):
        # Numbers arrive as their literal text already.
        if value is None or isinstance(value, str):
            return value
        if isinstance(value, bool):
            return "true" if value else "false"
        return json.dumps(value, separators=(",", ":"))

    def refuse(constant):
        # Python would read NaN and Infinity, which JSON does not have.
        raise ValueError(constant)

    def entries_of(body):
        if body is None:
            return None
        try:
            doc = json.loads(body, parse_float=str, parse_int=str, parse_constant=refuse)
        except (ValueError, RecursionError):
            return None
        if not isinstance(doc, dict):
            return None
        entries = doc.get("entries")
        if not isinstance(entries, list):
            return []
        return [{f: as_text(e.get(f)) if isinstance(e, dict) else None for f in fields} for e in entries]

    def extract(bodies: pd.Series) -> pd.Series:
        return bodies.map(entries_of)

    # Filters on the result must not parse the documents a second time.
    return F.pandas_udf(extract, ArrayType(schemas.DETAIL_ENTRY)).asNondeterministic()


# Null for a text that is no JSON object.  Otherwise the ``entries`` array of each document, every field as text with numbers
# exactly as written.  Spark's JSON readers render numbers through a double
# (5.50 becomes 5.5, 1e5 becomes 100000.0), so this one step runs in Python
# over Arrow batches.
detail_entries = _detail_entries_udf()


def classify_documents(order_details: DataFrame) -> DataFrame:
    """Landed detail documents parsed once: their ``entries``, a ``readable`` flag and ``body_length``.

    Copies are not yet collapsed.  Documents are parsed where they are read, and
    raw bodies never cross the network.
    """
    return (order_details.select("report_date", "order_id", "fetched_at", F.length("body").cast("int").alias("body_length"),
                                 detail_entries("body").alias("entries"))
            .withColumn("readable", F.col("entries").isNotNull()))


def document_lines(documents: DataFrame, collapse_copies: bool = True) -> DataFrame:
    """One row per element of a readable document's ``entries`` array, numbered from 1.

    Line fields are read as text, so a JSON number keeps the digits as written
    and a JSON null or missing field is null.  A missing, null or empty array
    gives no rows.  Copies of a document give identical lines, which collapse
    unless ``collapse_copies`` is off (a stream that already dropped copies).
    Documents are brought together by order before they are taken apart, so their
    lines need not move again to be compared, counted or joined by order.
    """
    readable = documents.where("readable").select("report_date", "order_id", "fetched_at", "entries")
    if collapse_copies:
        readable = readable.repartition("order_id")
    lines = (readable.select("report_date", "order_id", "fetched_at", F.posexplode("entries").alias("pos", "e"))
             .select("report_date", "order_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("item_seq"),
                     F.col("e.product_id").alias("product_id"),
                     F.col("e.product_desc").alias("product_desc"),
                     F.col("e.sold_qty").alias("sold_qty"),
                     F.col("e.unit_cost").alias("unit_cost")))
    return (lines.distinct() if collapse_copies else lines).drop("fetched_at")


def document_rejects(documents: DataFrame, collapse_copies: bool = True) -> DataFrame:
    """Documents that do not parse as a JSON object, with their length in characters; copies collapse."""
    rejects = (documents.where(~F.col("readable"))
               .select("report_date", "order_id", "fetched_at", "body_length"))
    return rejects.distinct() if collapse_copies else rejects


def scan_order_items(order_details: DataFrame) -> DataFrame:
    """Every readable order-detail document flattened into order lines."""
    return document_lines(classify_documents(spread_for_parsing(order_details)))


def scan_items_tolerant(order_details: DataFrame) -> DataFrame:
    """The order-detail documents that cannot be read."""
    return document_rejects(classify_documents(spread_for_parsing(order_details)))


def write_typed(df: DataFrame, path: str, columns) -> DataFrame:
    """Write a typed landed table partitioned by day (replacing those days) and read it back."""
    from fieldsales.sources.sinks import read_partitioned, write_days

    typed = df.select(*columns)
    write_days(typed, path)
    return read_partitioned(df.sparkSession, path, typed.schema)
