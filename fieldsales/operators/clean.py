"""Clean landed order and visit records.

Records landed more than once count once.  Names and codes of visits are
stripped (null becomes ''); of orders only the name is stripped, the code is
kept as landed.  Money text becomes an exact decimal, 0 when unreadable.
Nothing else is dropped, and the feed position is kept as a sequence number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.functions import parse_money, strip_or_blank

ORDER_COLUMNS = ["report_date", "order_id", "order_seq", "sales_rep", "customer_name",
                 "customer_name_raw", "customer_code", "order_value"]
VISIT_COLUMNS = ["report_date", "visit_id", "visit_seq", "sales_rep", "customer_name", "erp_code",
                 "time_spent"]


def clean_orders(order_feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean orders; ``keep`` names extra landed columns to carry along (e.g. channel)."""
    landed = order_feed.select("report_date", "id", "feed_seq", "sales_rep", "customer_name",
                               "customer_code", "balance", *keep).distinct()
    return landed.select(
        "report_date",
        F.col("id").alias("order_id"),
        F.col("feed_seq").alias("order_seq"),
        "sales_rep",
        strip_or_blank("customer_name").alias("customer_name"),
        F.col("customer_name").alias("customer_name_raw"),
        "customer_code",
        parse_money("balance").alias("order_value"),
        *keep,
    )


def clean_visits(visit_feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean visits: rep and time spent as landed, shop name and code stripped."""
    landed = visit_feed.select("report_date", "timesheet_id", "feed_seq", "rep_name", "shop_name",
                               "erp_code", "timespent", *keep).distinct()
    return landed.select(
        "report_date",
        F.col("timesheet_id").alias("visit_id"),
        F.col("feed_seq").alias("visit_seq"),
        F.col("rep_name").alias("sales_rep"),
        strip_or_blank("shop_name").alias("customer_name"),
        strip_or_blank("erp_code").alias("erp_code"),
        F.col("timespent").alias("time_spent"),
        *keep,
    )
