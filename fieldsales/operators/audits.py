"""Audits of matching and revenue: where the summary's rules count an order twice, never, or often.

All are joins and group-bys keyed by order id, shop or rep; hot shop codes are
aggregated map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.functions import strip_ws

MONEY = "decimal(28,2)"


def credited_orders(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders that the keyed match gives to any visit, with the number of those visits and of their reps.

    Visits are counted per shop and rep before they meet the orders, so a busy shop gives a row per order and
    rep, not one per order and visit.  A visit without a rep counts for the order's rep.
    """
    def per_rep(visits: DataFrame, key: str, order_key: str) -> DataFrame:
        return (visits.where(F.col(key) != "").groupBy("report_date", F.col(key).alias(order_key), F.col("sales_rep").alias("visiting_rep"))
                .agg(F.count("*").alias("visits")))

    codes = orders.select("report_date", F.col("customer_code").alias("erp_code")).where("erp_code != ''").distinct()
    without_code = visits.join(codes, ["report_date", "erp_code"], "left_anti")
    slim = orders.select("report_date", "order_id", "order_value", "sales_rep", "customer_code", "customer_name")
    credits = (slim.join(per_rep(visits, "erp_code", "customer_code"), ["report_date", "customer_code"])
               .unionByName(slim.join(per_rep(without_code, "customer_name", "customer_name"), ["report_date", "customer_name"])))
    return credits.groupBy("report_date", "order_id", "order_value").agg(
        F.sum("visits").alias("visits"), F.count_distinct(F.coalesce("visiting_rep", "sales_rep")).alias("visiting_reps"))


def orders_counted_twice(credited: DataFrame, called: DataFrame) -> DataFrame:
    """Orders credited both to a visit (``credited``) and to a call."""
    return called.join(credited.select("order_id", F.col("visits").alias("matched_rows"), "visiting_reps"), "order_id")


def orders_counted_nowhere(matched_ids: DataFrame, called: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders neither matched to any visit (``matched_ids``) nor called: their value is in no total."""
    return (orders.join(matched_ids, "order_id", "left_anti")
            .join(called.select("order_id"), "order_id", "left_anti"))


def repeat_visit_fanout(credited: DataFrame) -> DataFrame:
    """Orders credited to two or more visits, and the value counted beyond once."""
    return (credited.where(F.col("visits") >= 2)
            .select("report_date", "order_id", F.col("visits").alias("times_counted"), "visits",
                    F.col("visiting_reps").alias("reps"), "order_value",
                    (F.col("order_value") * (F.col("visits") - 1)).cast("decimal(38,2)").alias("extra_value")))


def channel_mix(orders: DataFrame, matched_ids: DataFrame, called: DataFrame) -> DataFrame:
    """Per day and declared channel: orders matched only, called only, both or neither, and their value."""
    hit = matched_ids.withColumn("_m", F.lit(True))
    call = called.select("order_id").withColumn("_c", F.lit(True))
    df = (orders.join(hit, "order_id", "left").join(call, "order_id", "left")
          .withColumn("channel", F.coalesce(F.col("channel"), F.lit(""))))
    m = F.col("_m").isNotNull()
    c = F.col("_c").isNotNull()
    return df.groupBy("report_date", "channel").agg(
        F.count("*").alias("orders"),
        F.count_if(m & ~c).alias("matched_only"),
        F.count_if(c & ~m).alias("called_only"),
        F.count_if(m & c).alias("both"),
        F.count_if(~m & ~c).alias("neither"),
        F.sum("order_value").cast(MONEY).alias("value"))


def visit_conversion(matched: DataFrame) -> DataFrame:
    """Per day and rep: visits, how many matched by code or by name, and the conversion share."""
    per_visit = (matched.where(F.col("sales_rep_final").isNotNull())
                 .groupBy("report_date", "sales_rep_final", "visit_id")
                 .agg(F.first("match_kind").alias("kind")))
    k = F.col("kind")
    return (per_visit.groupBy("report_date", F.col("sales_rep_final").alias("salesperson")).agg(
        F.count("*").alias("visits"),
        F.count_if(k == "code").alias("code_matched"),
        F.count_if(k == "name").alias("name_matched"),
        F.count_if(k == "none").alias("unmatched"))
        .withColumn("conversion",
                    ((F.col("code_matched") + F.col("name_matched")) / F.col("visits")).cast("double")))


def shared_customers(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Shops served by two or more reps on the same day, by visit or by order."""
    served = (visits.select("report_date", "sales_rep", "customer_name", F.lit(True).alias("by_visit"))
              .unionByName(orders.select("report_date", "sales_rep", "customer_name",
                                         F.lit(False).alias("by_visit")))
              .where(F.col("sales_rep").isNotNull() & (F.col("customer_name") != ""))
              .groupBy("report_date", "customer_name", "sales_rep")
              .agg(F.bool_or("by_visit").alias("visited"), F.bool_or(~F.col("by_visit")).alias("ordered")))
    return (served.groupBy("report_date", F.col("customer_name").alias("customer")).agg(
        F.sort_array(F.collect_list("sales_rep")).alias("reps"),
        F.count_if("visited").cast("int").alias("visiting_reps"),
        F.count_if("ordered").cast("int").alias("ordering_reps"))
        .where(F.size("reps") >= 2))


def call_only_customers(called: DataFrame, visits: DataFrame) -> DataFrame:
    """Shops that ordered by phone and were never visited on any day."""
    ever_visited = visits.select(F.col("customer_name").alias("customer_called")).distinct()
    calls = (called.where(F.col("customer_called") != "")
             .join(ever_visited, "customer_called", "left_anti"))
    per_rep = calls.groupBy("customer_called", "sales_rep").agg(
        F.count("*").alias("orders"), F.sum("order_value").alias("value"),
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"))
    return (per_rep.groupBy(F.col("customer_called").alias("customer")).agg(
        F.sum("orders").alias("orders"), F.sum("value").cast(MONEY).alias("value"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sort_array(F.collect_list("sales_rep")).alias("reps")))


def customer_name_variants(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Shop codes recorded under two or more distinct names across orders and visits."""
    rows = (orders.select(strip_ws("customer_code").alias("code"), "customer_name",
                          F.col("order_id").alias("_order"), F.lit(None).cast("long").alias("_visit"))
            .unionByName(visits.select(F.col("erp_code").alias("code"), "customer_name",
                                       F.lit(None).cast("long").alias("_order"),
                                       F.col("visit_id").alias("_visit")))
            .where(F.col("code").isNotNull() & (F.col("code") != "")))
    per_name = rows.select("code", "customer_name").distinct()
    counts = rows.groupBy("code").agg(F.count_distinct("_order").alias("orders"),
                                      F.count_distinct("_visit").alias("visits"))
    names = (per_name.where(F.col("customer_name") != "").groupBy("code")
             .agg(F.sort_array(F.collect_list("customer_name")).alias("names"))
             .where(F.size("names") >= 2))
    return (names.join(counts, "code", "inner")
            .withColumn("name_count", F.size("names").cast("int")))


def orders_without_details(orders: DataFrame, documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with no printable line, and why: no document, only unreadable ones, or no lines."""
    docs = documents.groupBy("order_id").agg(F.bool_or("readable").alias("_any_readable"))
    with_lines = lines.select("order_id").distinct()
    reason = (F.when(F.col("_any_readable").isNull(), F.lit("missing"))
              .when(~F.col("_any_readable"), F.lit("unreadable")).otherwise(F.lit("no_lines")))
    return (orders.join(with_lines, "order_id", "left_anti").join(docs, "order_id", "left")
            .withColumn("reason", reason))


def order_value_reconciliation(orders: DataFrame, printable: DataFrame) -> DataFrame:
    """Each order's balance against the value of its printed lines (quantity times cost)."""
    per_order = printable.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("line_value").cast("decimal(38,2)").alias("lines_value"))
    return (orders.join(per_order, "order_id", "inner")
            .withColumn("difference", (F.col("order_value") - F.col("lines_value")).cast("decimal(38,2)")))


def product_sales_daily(printable: DataFrame) -> DataFrame:
    """Each product's lines, orders, quantity and value per day; ids compare as text."""
    return printable.groupBy("report_date", "product_id").agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"),
        F.sum("line_value").cast("decimal(38,2)").alias("value"))


def hot_key_profile(orders: DataFrame, top: int = 20) -> DataFrame:
    """The shop codes holding the most orders, with their share of all orders."""
    total = orders.select(F.count("*")).scalar()
    counts = (orders.where(F.col("customer_code").isNotNull() & (F.col("customer_code") != ""))
              .groupBy("customer_code").agg(F.count("*").alias("orders")))
    ranked = counts.orderBy(F.col("orders").desc(), F.col("customer_code")).limit(top)
    # The window runs over the top-k rows only, after the limit.
    w = Window.orderBy(F.col("orders").desc(), F.col("customer_code"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "customer_code", "orders",
                         (F.col("orders") / total).cast("double").alias("share"))
