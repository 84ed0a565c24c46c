"""Operators on small rows built here, checked against plain-Python versions of the same rules.

The shop names, codes and reps below are made up for the tests.  The rows
include the awkward cases the feeds carry: null and blank keys, padded
names, copies of a record, one shop code shared by many orders, and money
text that does not read as a number.
"""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from fieldsales import schemas
from fieldsales.functions import format_money, parse_money
from fieldsales.operators import calls, clean, detail, match, summary
from fieldsales.sources import scans

DAY = dt.date(2026, 3, 2)
DAY2 = dt.date(2026, 3, 3)


def feed(spark, table, rows):
    names = schemas.TABLES[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.TABLES[table])


def order(i, day=DAY, rep="Ana", name="Shop A", code="C1", balance="10.00", seq=None):
    return {"id": i, "report_date": day, "feed_seq": seq if seq is not None else i,
            "landed_at": dt.datetime(2026, 3, 2, 8, 0), "sales_rep": rep, "customer_name": name,
            "customer_code": code, "balance": balance, "purchase_order": i, "country_id": 1, "workflow_id": 1,
            "entry_time": dt.datetime(2026, 3, 2, 7, 0), "photos": []}


def visit(i, day=DAY, rep="Ana", name="Shop A", code="C1", spent="00:10", seq=None):
    return {"timesheet_id": i, "report_date": day, "feed_seq": seq if seq is not None else i,
            "landed_at": dt.datetime(2026, 3, 2, 9, 0), "rep_name": rep, "shop_name": name, "erp_code": code,
            "timespent": spent}


def test_parse_and_format_money(spark):
    texts = ["12,480.50", " 7 ", "", None, "abc", "-3.10", "1e5", ".5", "1,2,3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    assert got == [Decimal("12480.50"), Decimal("7.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("-3.10"), Decimal("0.00"), Decimal("0.50"), Decimal("123.00")]
    nums = spark.createDataFrame([(Decimal("1234.565"),), (Decimal("0"),), (None,), (Decimal("-0.005"),)],
                                 "v decimal(18,4)")
    assert [r[0] for r in nums.select(format_money("v")).collect()] == ["1,234.57", "0.00", None, "-0.01"]


def test_money_too_large_fails_instead_of_counting_as_nothing(spark):
    df = spark.createDataFrame([("1",), ("9" * 17,)], "t string")
    with pytest.raises(Exception, match="number too large"):
        df.select(parse_money("t")).collect()
    assert df.where("t = '1'").select(parse_money("t")).first()[0] == Decimal("1.00")


def test_clean_orders_collapses_copies_and_strips_names(spark):
    rows = [order(1, name="  Shop A \t", balance="1,000.25"), order(1, name="  Shop A \t", balance="1,000.25"),
            order(2, name=None, balance="n/a")]
    got = {r.order_id: r for r in clean.clean_orders(feed(spark, "order_feed", rows)).collect()}
    assert set(got) == {1, 2}
    assert got[1].customer_name == "Shop A" and got[1].order_value == Decimal("1000.25")
    assert got[2].customer_name == "" and got[2].order_value == Decimal("0.00")


def _random_day(seed):
    rnd = random.Random(seed)
    names = ["Shop A", "Shop B", "Shop C", "", "Shop D"]
    codes = ["C1", "C2", "", None, "C3"]
    reps = ["Ana", "Ben", None, ""]
    orders = [order(i, day=rnd.choice([DAY, DAY2]), rep=rnd.choice(reps), name=rnd.choice(names),
                    code=rnd.choice(codes), balance=str(rnd.randint(0, 500)))
              for i in range(1, 40)]
    orders += [order(100 + i, rep="Ana", name="Shop A", code="C1") for i in range(15)]  # one hot shop code
    visits = [visit(i, day=rnd.choice([DAY, DAY2]), rep=rnd.choice(reps), name=rnd.choice(names),
                    code=rnd.choice(codes[:3] + [""])) for i in range(1, 25)]
    return orders, visits


def _brute_match(orders, visits):
    """Code partners if any, else name partners, else one unmatched row, per visit."""
    out = Counter()
    for v in visits:
        vname = (v["shop_name"] or "").strip()
        vcode = (v["erp_code"] or "").strip()
        same_day = [o for o in orders if o["report_date"] == v["report_date"]]
        by_code = [o for o in same_day if vcode != "" and o["customer_code"] not in (None, "")
                   and o["customer_code"] == vcode]
        by_name = [o for o in same_day if vname != "" and (o["customer_name"] or "").strip() == vname]
        if by_code:
            out.update((v["timesheet_id"], o["id"], "code") for o in by_code)
        elif by_name:
            out.update((v["timesheet_id"], o["id"], "name") for o in by_name)
        else:
            out[(v["timesheet_id"], None, "none")] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_match_fallback_against_brute_force(spark, seed):
    orders, visits = _random_day(seed)
    o = clean.clean_orders(feed(spark, "order_feed", orders))
    v = clean.clean_visits(feed(spark, "visit_feed", visits))
    got = Counter((r.visit_id, r.order_id, r.match_kind)
                  for r in match.match_fallback(v, o).select("visit_id", "order_id", "match_kind").collect())
    assert got == _brute_match(orders, visits)

    # The rep grain carries the same value per visit and ordering rep, pre-aggregated.
    by_rep = match.match_fallback(v, o, grain="rep")
    got_value = Counter()
    for r in by_rep.collect():
        got_value[(r.visit_id, r.match_kind)] += r.order_value or 0
    want_value = Counter()
    value = {x["id"]: Decimal(x["balance"]) for x in orders}
    for (vid, oid, kind), n in _brute_match(orders, visits).items():
        want_value[(vid, kind)] += (value[oid] if oid is not None else 0) * n
    assert +got_value == +want_value


@pytest.mark.parametrize("seed", [4, 5])
def test_called_orders_against_brute_force(spark, seed):
    orders, visits = _random_day(seed)
    o = clean.clean_orders(feed(spark, "order_feed", orders))
    v = clean.clean_visits(feed(spark, "visit_feed", visits))
    got = sorted(r.order_id for r in calls.called_orders(v, o).collect())
    visited = {(x["report_date"], (x["shop_name"] or "").strip()) for x in visits}
    want = sorted(x["id"] for x in orders if (x["report_date"], (x["customer_name"] or "").strip()) not in visited)
    assert got == want


def test_document_scan_keeps_digits_and_sets_unreadable_aside(spark):
    docs = [
        (1, '{"entries": [{"product_id": 7, "product_desc": "7 - Soap", "sold_qty": 5.50, "unit_cost": "2"},'
            ' {"product_id": "8", "product_desc": null}]}'),
        (1, '{"entries": [{"product_id": 7, "product_desc": "7 - Soap", "sold_qty": 5.50, "unit_cost": "2"},'
            ' {"product_id": "8", "product_desc": null}]}'),
        (2, '{"entries": []}'),
        (3, '{"entries": [{"product_id": 9'),
        (4, "<html><body>Bad gateway</body></html>"),
        (5, "{}"),
    ]
    rows = [{"order_id": i, "report_date": DAY, "fetched_at": dt.datetime(2026, 3, 2, 10, 0), "body": b}
            for i, b in docs]
    df = feed(spark, "order_details", rows)
    lines = sorted(tuple(r) for r in scans.scan_order_items(df).select(
        "order_id", "item_seq", "product_id", "product_desc", "sold_qty", "unit_cost").collect())
    assert lines == [(1, 1, "7", "7 - Soap", "5.50", "2"), (1, 2, "8", None, None, None)]
    rejects = sorted((r.order_id, r.body_length) for r in scans.scan_items_tolerant(df).collect())
    assert rejects == [(3, len(docs[3][1])), (4, len(docs[4][1]))]


def test_report_rows_are_numbered_without_gaps(spark, small_dir):
    from fieldsales.plans import jobs
    rows = jobs.report_rows(spark, small_dir).select("report_date", "salesperson", "row_idx", "row_kind").collect()
    per_rep = {}
    for r in rows:
        per_rep.setdefault((r.report_date, r.salesperson), []).append((r.row_idx, r.row_kind))
    assert per_rep
    for listing in per_rep.values():
        listing.sort()
        assert [i for i, _ in listing] == list(range(1, len(listing) + 1))
        assert listing[0][1] == "customer" and listing[-1][1] == "separator"


def test_printable_line_values(spark):
    items = spark.createDataFrame(
        [(1, 1, "7", "7 - Soap", "3", "1.335"), (1, 2, None, "Loose item", "x", "2")],
        "order_id long, item_seq int, product_id string, product_desc string, sold_qty string, unit_cost string")
    got = {r.item_seq: r for r in detail.project_line_items(items).collect()}
    assert got[1].description == "Soap" and got[1].line_value == Decimal("4.01")
    assert got[2].product_id == "" and got[2].quantity == Decimal("0")


def test_every_document_gives_lines_or_a_reject(spark):
    # Made-up replies, some of them damaged on purpose.
    good = ['{"entries": [{"sold_qty": 1.50}], "entries": [{"sold_qty": 2.50}]}', ' {"entries": [{"sold_qty": 1e5}]}']
    bad = ['{"entries": [{"sold_qty": 1}]} and more', '{"entries": [{"sold', "<html></html>", "[1]", "", None, '{"entries": [{"sold_qty": NaN}]}', '{"total": -Infinity}', "[" * 100_000]
    docs = feed(spark, "order_details", [{"order_id": i, "report_date": DAY, "fetched_at": None, "body": b} for i, b in enumerate(good + bad)])
    parsed = scans.classify_documents(docs)
    assert sorted((r.order_id, r.sold_qty) for r in scans.document_lines(parsed).collect()) == [(0, "2.50"), (1, "1e5")]
    assert sorted(r.order_id for r in scans.document_rejects(parsed).collect()) == list(range(2, 2 + len(bad)))
