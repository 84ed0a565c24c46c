"""Declared schemas of the landed tables.

Landed data is read under these schemas rather than inferred, so a record of
the wrong shape fails the job instead of silently changing types.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


ORDER_FEED = _s(
    ("id", LongType()), ("report_date", DateType()), ("feed_seq", LongType()),
    ("landed_at", TimestampNTZType()), ("purchase_order", LongType()), ("channel", StringType()),
    ("sales_rep", StringType()), ("lpo_number", StringType()), ("customer_name", StringType()),
    ("customer_code", StringType()), ("customer_credit_limit", DecimalType(18, 2)),
    ("supplier_name", StringType()), ("region", StringType()), ("location", StringType()),
    ("territory", StringType()), ("total_value", StringType()), ("payment_method", StringType()),
    ("amount_paid", StringType()), ("balance", StringType()), ("payment_status", StringType()),
    ("expected_delivery_date", DateType()), ("actual_delivery_date", DateType()),
    ("duration", StringType()), ("stage", StringType()), ("erp_post_flag", StringType()),
    ("invoice_number", StringType()), ("erp", StringType()), ("erp_message", StringType()),
    ("order_type", StringType()), ("entry_time", TimestampNTZType()),
    ("volume_equivalent", StringType()), ("photos", ArrayType(StringType())),
    ("can_be_scheduled", BooleanType()), ("country_id", IntegerType()), ("workflow_id", IntegerType()),
)

VISIT_FEED = _s(
    ("timesheet_id", LongType()), ("report_date", DateType()), ("feed_seq", LongType()),
    ("landed_at", TimestampNTZType()), ("rep_name", StringType()), ("shop_name", StringType()),
    ("erp_code", StringType()), ("timespent", StringType()),
)

ORDER_DETAILS = _s(
    ("order_id", LongType()), ("report_date", DateType()), ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

REPORT_REQUESTS = _s(
    ("request_id", LongType()), ("report_date", DateType()), ("requested_at", TimestampNTZType()),
    ("country_id", IntegerType()), ("stage", StringType()), ("workflow_id", IntegerType()),
    ("currency", StringType()), ("order_date_override", StringType()),
    ("date_range_override", StringType()), ("send_mail", BooleanType()),
)

# Columns each landed table must always carry; a record without them does not fit.
REQUIRED = {
    "order_feed": ["id", "report_date", "feed_seq", "landed_at"],
    "visit_feed": ["timesheet_id", "report_date", "feed_seq", "landed_at"],
    "order_details": ["order_id", "report_date", "fetched_at", "body"],
    "report_requests": ["request_id", "report_date", "requested_at"],
}

TABLES = {
    "order_feed": ORDER_FEED,
    "visit_feed": VISIT_FEED,
    "order_details": ORDER_DETAILS,
    "report_requests": REPORT_REQUESTS,
}

# One order-detail line as the service writes it.  Fields are read as text so
# that JSON numbers keep the digits written in the document.
DETAIL_ENTRY = _s(("product_id", StringType()), ("product_desc", StringType()),
                  ("sold_qty", StringType()), ("unit_cost", StringType()))
DETAIL_DOCUMENT = StructType([StructField("entries", ArrayType(DETAIL_ENTRY), True)])
