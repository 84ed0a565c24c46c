"""Repeated landings: how often each record landed, and whether its rows are equal in every column."""

import datetime as dt

from fieldsales.operators.quality import duplicate_landings
from fieldsales.plans import jobs
from tests.helpers import assert_same, duck_rows, spark_rows

DAY = dt.date(2026, 9, 1)
NOON = dt.datetime(2026, 9, 1, 12)


def test_rows_are_compared_in_every_column(spark):
    rows = [
        (1, DAY, NOON, "a", None), (1, DAY, NOON, "a", None), (1, DAY, NOON, "a", None),
        (2, DAY, NOON, "a", None), (2, DAY, NOON, None, "a"),
        (3, DAY, NOON, "a", ""), (3, DAY, NOON, "a", None),
        (4, DAY, NOON, "a", "b"), (4, DAY, NOON.replace(microsecond=1), "a", "b"),
        (5, DAY, NOON, "a", "b"),
    ]
    table = spark.createDataFrame(rows, "id long, report_date date, landed_at timestamp_ntz, shop string, body string")
    got = {r.record_id: (r.source, r.report_date, r.copies, r.identical) for r in duplicate_landings(table, "feed", "id").collect()}
    assert got == {1: ("feed", DAY, 3, True), 2: ("feed", DAY, 2, False), 3: ("feed", DAY, 2, False), 4: ("feed", DAY, 2, False)}


def test_all_feeds_against_sql(spark, medium_dir):
    sql = " UNION ALL ".join(
        f"SELECT '{table}', {key}, min(report_date), count(*), count(DISTINCT t) = 1 FROM {table} t GROUP BY {key} HAVING count(*) > 1"
        for table, key in [("order_feed", "id"), ("visit_feed", "timesheet_id"), ("order_details", "order_id")])
    assert_same(spark_rows(jobs.duplicate_landings(spark, medium_dir)), duck_rows(medium_dir, sql))
