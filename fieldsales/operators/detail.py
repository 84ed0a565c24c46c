"""Line items and the per-rep detail listing.

A rep's listing is a sequence of blocks, one per ledger customer in listing
position: a customer row, then a header and one row per order line (or a
single no-orders row), then a separator.  Row numbers are computed from the
block sizes with a running sum over the rep's entries, and line numbers from
the line counts of an entry's orders, so no window ever spans order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.functions import (customer_label, format_money, line_value, parse_decimal,
                                  strip_product_prefix, time_spent_label)

SCOPE = ("report_date",)
QTY = "decimal(18,4)"

REPORT_ROW_COLUMNS = ["row_idx", "row_kind", "cell_1", "cell_2", "quantity", "unit_cost", "line_value"]


def printable_line(df: DataFrame) -> DataFrame:
    """Add the printable fields of an order line: id text, description, numbers and line value."""
    q = parse_decimal("sold_qty", 18, 4)
    c = parse_decimal("unit_cost", 18, 4)
    return (df.withColumn("description", strip_product_prefix("product_id", "product_desc"))
            .withColumn("product_id", F.coalesce(F.col("product_id"), F.lit("")))
            .withColumn("quantity", q)
            .withColumn("unit_cost", c)
            .withColumn("line_value", line_value(q, c))
            .withColumn("line_value_text", format_money(F.col("line_value"))))


def project_line_items(items: DataFrame) -> DataFrame:
    """One printable line per scanned order line."""
    return printable_line(items).select("order_id", "item_seq", "product_id", "description",
                                        "quantity", "unit_cost", "line_value", "line_value_text")


def place_orders(ledger: DataFrame, items: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """The orders with lines of each ledger entry: ``order_pos`` in the entry, number of ``lines`` and ``lines_before`` them.

    These few columns place every line, so the lines themselves are moved only once, to meet their order.
    """
    keys = [*scope, "salesperson", "customer"]
    counts = items.groupBy("order_id").agg(F.count("*").alias("lines"))
    listed = ledger.select(*keys, F.posexplode("order_ids").alias("_pos", "order_id"))
    earlier = Window.partitionBy(*keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    return (listed.join(counts, "order_id")
            .withColumn("lines_before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
            .withColumn("order_pos", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def join_order_items(placed: DataFrame, items: DataFrame) -> DataFrame:
    """Each ledger entry with the lines of all its orders, order by order, in document order.

    ``placed`` are the entries' orders (``place_orders``).  A line's number is the number of lines
    before its order plus its ``item_seq`` (lines of a document are numbered 1, 2, ... without gaps).
    """
    lines = items.select("order_id", "item_seq", "product_id", "product_desc", "sold_qty", "unit_cost")
    return (placed.join(lines, "order_id")
            .withColumn("line_no", (F.col("lines_before") + F.col("item_seq")).cast("long"))
            .drop("lines", "lines_before"))


def report_row_offsets(positions: DataFrame, placed: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Where each entry's block starts in the rep's listing: 3 rows plus one per line."""
    keys = [*scope, "salesperson", "customer"]
    counts = placed.groupBy(*keys).agg(F.sum("lines").alias("item_rows"))
    earlier = Window.partitionBy(*scope, "salesperson").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (positions.join(counts, keys, "left")
            .withColumn("item_rows", F.coalesce(F.col("item_rows"), F.lit(0)).cast("long"))
            .withColumn("rows_taken", F.col("item_rows") + 3)
            .withColumn("start_row", (F.coalesce(F.sum("rows_taken").over(earlier), F.lit(0)) + 1).cast("long")))


def report_rows(offsets: DataFrame, placed: DataFrame, items: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Every rep's detail listing as rows ``row_idx, row_kind, cell_1, cell_2, quantity, unit_cost, line_value``.

    ``offsets`` holds ledger entries with ``visit_type``, ``time_spent``,
    ``item_rows`` and ``start_row``; ``placed`` their orders (``place_orders``) and ``items`` the order lines.
    """
    keys = [*scope, "salesperson", "customer"]
    blank = F.lit("")
    no_num = F.lit(None).cast(QTY)

    def rows(df, idx, kind, c1, c2, qty=no_num, cost=no_num, value=blank, kind_col=None):
        return df.select(*scope, "salesperson", idx.cast("int").alias("row_idx"),
                         (kind_col if kind_col is not None else F.lit(kind)).alias("row_kind"), c1.alias("cell_1"), c2.alias("cell_2"),
                         qty.cast(QTY).alias("quantity"), cost.cast(QTY).alias("unit_cost"),
                         value.alias("line_value"))

    start = F.col("start_row")
    has_items = F.col("item_rows") > 0
    # The customer row, the header or no-orders row, and the separator of
    # each block come from one pass over the entries.
    fixed = F.array(
        F.struct(start.alias("idx"), F.lit("customer").alias("kind"),
                 customer_label("customer", "visit_type").alias("c1"),
                 time_spent_label("time_spent", "visit_type").alias("c2"), blank.alias("lv")),
        F.struct((start + 1).alias("idx"),
                 F.when(has_items, F.lit("item_header")).otherwise(F.lit("no_orders")).alias("kind"),
                 F.when(has_items, F.lit("Product ID")).otherwise(F.lit("No orders")).alias("c1"),
                 F.when(has_items, F.lit("Product Description")).otherwise(blank).alias("c2"),
                 F.when(has_items, F.lit("Order Value")).otherwise(blank).alias("lv")),
        F.struct((start + F.col("rows_taken") - 1).alias("idx"), F.lit("separator").alias("kind"),
                 blank.alias("c1"), blank.alias("c2"), blank.alias("lv")))
    block_rows = offsets.select(*scope, "salesperson", F.explode(fixed).alias("r"))
    block_rows = rows(block_rows, F.col("r.idx"), None, F.col("r.c1"), F.col("r.c2"), value=F.col("r.lv"),
                      kind_col=F.col("r.kind"))
    lines = printable_line(join_order_items(placed.join(offsets.select(*keys, "start_row"), keys), items))
    item_rows = rows(lines, start + 1 + F.col("line_no"), "item", F.col("product_id"), F.col("description"),
                 F.col("quantity"), F.col("unit_cost"), F.col("line_value_text"))
    return block_rows.unionByName(item_rows)
