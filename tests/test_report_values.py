"""The report's jobs over one small day whose figures were worked out by hand.

Reps, shops and codes are made up for the tests.  The day has a shop visited twice, a visit without a rep,
a visit that matches by name only, an order matched by code under another name, and a rep off the roster.
"""

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fieldsales import schemas
from fieldsales.functions import customer_label, format_count, rep_key, sanitize_key, time_spent_label
from fieldsales.plans import jobs

DAY, NEXT, EMPTY = dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 12, 1)
BEN = "Ben & Co"


def write(spark, folder, table, rows):
    names = schemas.TABLES[table].fieldNames()
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.TABLES[table]).write.parquet(
        f"{folder}/{table}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("small-day"))
    at = dt.datetime(2026, 9, 1, 18, 0)
    visits = [(1, "Ana", " Loja Um ", "101", "35 min"), (2, None, "Loja Dois", "", ""), (3, BEN, "Loja Tres", "999", None),
              (4, "Ana", "Loja Um\t", "101", "5 min")]
    orders = [(1, DAY, "Ana", "Loja Um", "101", "1,000.50"), (2, DAY, BEN, "Outra", "101", "200"),
              (3, DAY, BEN, "Loja Dois", "202", "50.00"), (4, DAY, "Cid", "Loja Quatro", "404", "n/a"),
              (5, DAY, None, "Loja Um", None, "7"), (6, DAY, "Dan", "Loja Um", "", "1")]
    orders += [(100 + i, NEXT, "Zed", "Longe", None, "1") for i in range(27)]
    write(spark, path, "visit_feed", [
        {"timesheet_id": i, "report_date": DAY, "feed_seq": i, "landed_at": at, "rep_name": rep, "shop_name": shop, "erp_code": code,
         "timespent": spent} for i, rep, shop, code, spent in [*visits, visits[0]]])
    write(spark, path, "order_feed", [
        {"id": i, "purchase_order": i, "report_date": day, "feed_seq": i, "landed_at": at, "entry_time": at, "sales_rep": rep,
         "customer_name": shop, "customer_code": code, "balance": value, "photos": [], "country_id": 7 if i == 4 else 149,
         "workflow_id": 1, "stage": "2"} for i, day, rep, shop, code, value in [*orders, orders[0]]])
    asked = {"country_id": 149, "workflow_id": 1, "stage": "0", "send_mail": True}
    write(spark, path, "report_requests", [
        {**asked, "request_id": 1, "report_date": DAY, "requested_at": dt.datetime(2026, 9, 1, 7, 5), "order_date_override": "2026-9-2"},
        {**asked, "request_id": 2, "report_date": EMPTY, "requested_at": dt.datetime(2026, 12, 1, 12, 0), "currency": "USD"}])
    return path


def rows(df, *columns, day=DAY):
    df = df.where(F.col("report_date") == day) if "report_date" in df.columns else df
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


FIGURES = [("Ana", 1, D("2401.00"), 0, D("0.00")), (BEN, 2, D("50.00"), 1, D("200.00")), ("Cid", 0, D("0.00"), 1, D("0.00"))]


def test_summary_totals_and_roster(spark, folder):
    assert rows(jobs.rep_summary(spark, folder), *jobs.SUMMARY_OUT[1:]) == FIGURES
    assert rows(jobs.kpi_totals(spark, folder), "customers_visited", "customers_called", "total_customers", "order_value_from_visits",
                "order_value_from_calls", "total_revenue") == [(3, 2, 5, D("2451.00"), D("200.00"), D("2651.00"))]
    assert rows(jobs.rep_roster(spark, folder), "rep_position", "salesperson") == [(1, "Ana"), (2, BEN), (3, "Cid")]
    assert rows(jobs.semi_join_roster(spark, folder), "order_id") == [(1,), (2,), (3,), (4,)]
    assert rows(jobs.visited_names(spark, folder), "customer_name", "visits") == [("Loja Dois", 1), ("Loja Tres", 1), ("Loja Um", 2)]


def test_joins_by_code_and_by_name(spark, folder):
    assert rows(jobs.join_by_code(spark, folder), "visit_id", "order_id") == [(1, 1), (1, 2), (2, None), (3, None), (4, 1), (4, 2)]
    assert rows(jobs.join_by_name(spark, folder), "visit_id", "order_id") == [
        (1, 1), (1, 5), (1, 6), (2, 3), (3, None), (4, 1), (4, 5), (4, 6)]


def test_old_match_fills_a_gap_from_the_same_position(spark, folder):
    assert rows(jobs.match_positional(spark, folder), "row_pos", "visit_id", "sales_rep_final", "order_id", "order_value", "customer_code") == [
        (1, 1, "Ana", 1, D("1000.50"), "101"), (2, 1, "Ana", 2, D("200.00"), "101"), (3, 2, "Dan", 6, D("1.00"), ""),
        (4, 3, BEN, 3, D("50.00"), "202"), (5, 4, "Ana", 1, D("1000.50"), "101"), (6, 4, "Ana", 2, D("200.00"), "101")]


def test_orders_credited_more_than_once(spark, folder):
    assert rows(jobs.orders_counted_twice(spark, folder), "order_id", "matched_rows", "visiting_reps", "customer_called") == [
        (2, 2, 1, "Outra")]
    assert rows(jobs.repeat_visit_fanout(spark, folder), "order_id", "times_counted", "visits", "reps", "extra_value") == [
        (1, 2, 2, 1, D("1000.50")), (2, 2, 2, 1, D("200.00"))]


def test_how_each_shop_was_reached(spark, folder):
    assert rows(jobs.classify_contact(spark, folder), "salesperson", "customer", "ordered", "visit_type") == [
        ("Ana", "Loja Um", True, "Visited"), (BEN, "Loja Dois", True, "Visited"), (BEN, "Loja Tres", False, "Visited"),
        (BEN, "Outra", True, "Called"), ("Cid", "Loja Quatro", True, "Called"), ("Dan", "Loja Um", True, "No Visit")]


def test_documents(spark, folder):
    head = ["SALESPERSON", "CUSTOMERS VISITED", "ORDER VALUE FROM VISITS", "CUSTOMERS CALLED", "ORDER VALUE FROM CALLS"]
    cells = [["Ana", "1", "2,401.00", "0", "0.00"], [BEN, "2", "50.00", "1", "200.00"], ["Cid", "0", "0.00", "1", "0.00"]]
    text = "\n".join("{:>11} {:>18} {:>23} {:>17} {:>22}".format(*line) for line in [head, *cells])
    assert rows(jobs.render_text(spark, folder), "document", "lines") == [(text, 4)]

    [(html, empty, count, shaded)] = rows(jobs.render_html_table(spark, folder), "html", "empty", "data_rows", "shaded_rows")
    assert re.findall("<t[hd][ >].*?>?([^<>]*)</t[hd]>", html) == [c.replace("&", "&amp;") for line in [head, *cells] for c in line]
    assert (empty, count, shaded, html.count("background-color")) == (False, 3, 1, 1)

    digest = jobs.render_digest(spark, folder)
    shown = ["day_label", "customers_text", "currency", "revenue_text"]
    assert rows(digest, *shown) == [("Tuesday, 2026-09-01", "5", "MZN", "MZN 2,651.00")]
    assert rows(digest, *shown, day=EMPTY) == [("Tuesday, 2026-12-01", "0", "USD", "USD 0.00")]
    assert html in rows(digest, "html")[0][0]
    assert "<p><em>No data available</em></p>" in rows(digest, "html", day=EMPTY)[0][0]


def test_long_texts_are_not_read_from_a_stored_table(spark, small_dir):
    texts = jobs.rep_detail_text(spark, small_dir)
    assert "document" not in spark.read.parquet(*texts.inputFiles()).columns


def test_requests_dates_and_pages(spark, folder):
    assert rows(jobs.date_labels(spark, folder), "request_id", "day_label", "override_label", "time_label") == [
        (1, "Tuesday, 2026-09-01", "Wednesday, 2026-09-02", "07:05 AM"), (2, "Tuesday, 2026-12-01", None, "12:00 PM")]
    tokens = ["order_date_token", "date_range_token", "display_date"]
    assert rows(jobs.report_date_tokens(spark, folder), *tokens) == [("2026-9-2", "2026-09-01 - 2026-09-01", "2026-09-01")]
    assert rows(jobs.report_date_tokens(spark, folder), *tokens, day=EMPTY) == [
        ("Tue+Dec+01+2026", "2026-12-01 - 2026-12-01", "2026-12-01")]
    assert rows(jobs.filter_orders(spark, folder), "request_id", "order_id") == [(1, 1), (1, 2), (1, 3), (1, 5), (1, 6)]
    assert rows(jobs.latest_visits(spark, folder), "rank", "visit_id") == [(1, 4), (2, 3), (3, 2), (4, 1)]
    page = jobs.page_orders(spark, folder).where(F.col("report_date") == NEXT).orderBy("position")
    assert [tuple(r) for r in page.select("position", "order_id", "page_total", "last_page").collect()] == [
        (i + 1, 100 + i, 27, 2) for i in range(25)]


def test_key_profile(spark, folder):
    found = {r.column_name: r for r in jobs.profile_key_hygiene(spark, folder).collect()}
    code, shop, rep = found["visit_feed.erp_code"], found["visit_feed.shop_name"], found["visit_feed.rep_name"]
    assert (code.rows, code.null_count, code.empty_count, code.short_count, code.min_length, code.max_length, code.all_set) == (4, 0, 1, 4, 0, 3, False)
    assert (shop.padded_count, shop.control_count, shop.all_set) == (2, 1, True)
    assert (rep.null_count, rep.short_count, rep.all_set) == (1, 3, False)


def test_labels(spark):
    one = spark.range(1).select(
        rep_key(F.lit("J. da Silva" + "x" * 40)), customer_label(F.lit("Loja"), F.lit("Visited & Called")),
        customer_label(F.lit(None).cast("string"), F.lit("No Visit")), time_spent_label(F.lit("5 min"), F.lit("Visited")),
        time_spent_label(F.lit("5 min"), F.lit("Called")), format_count(F.lit(1234567)), sanitize_key(F.lit(" \"'12\x0134'\" ")))
    assert tuple(one.first()) == ("J__da_Silva" + "x" * 20, "Loja (visited & called)", "", "Time Spent: 5 min", "", "1,234,567", "1234")
