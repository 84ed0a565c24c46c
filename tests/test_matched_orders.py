"""Which orders match any visit, without the pairs."""

import datetime as dt

from fieldsales.operators.match import match_fallback, matched_orders
from fieldsales.plans.jobs import Day

DAY, NEXT = dt.date(2026, 9, 1), dt.date(2026, 9, 2)


def ids(df):
    return sorted(r.order_id for r in df.select("order_id").collect())


def test_name_counts_only_for_visits_without_a_code_match(spark):
    visits = spark.createDataFrame(
        [(DAY, "7", "ALFA")] * 50 + [(DAY, "9", "BETA"), (DAY, None, "GAMA"), (DAY, "", "")],
        "report_date date, erp_code string, customer_name string")
    orders = spark.createDataFrame(
        [(DAY, 1, "7", "OTHER"), (DAY, 2, "8", "ALFA"), (DAY, 3, None, "BETA"), (DAY, 4, "8", "GAMA"),
         (DAY, 5, "", ""), (DAY, 6, None, None), (NEXT, 7, "7", "BETA")],
        "report_date date, order_id long, customer_code string, customer_name string")
    assert ids(matched_orders(visits, orders)) == [1, 3, 4]


def test_same_orders_as_the_full_match(spark, medium_dir):
    day = Day(spark, medium_dir)
    full = match_fallback(day.visits, day.orders).where("order_id IS NOT NULL").select("order_id").distinct()
    assert ids(matched_orders(day.visits, day.orders)) == ids(full)
