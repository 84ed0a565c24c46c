"""Shops, products, page ingest and revisions against plain-Python versions of the same rules.

All shops, reps, products and pages are made up for the tests.
"""

import datetime as dt
import json
import random
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldsales.operators import clean, forecast, revisions, sharing, summary, tracing
from fieldsales.operators import calls, match
from fieldsales.sources import pages
from tests.test_operators import feed, order, visit

START = dt.date(2026, 3, 2)


def days(n):
    return START + dt.timedelta(days=n)


def random_records(seed, n=120):
    """Few shops under several codes and spellings; shop C1 holds a third of the orders."""
    rnd = random.Random(seed)
    names, codes, reps = ["Shop A", " Shop A ", "SHOP A", "Shop B", "", None, "Shop C"], ["C1", "C1", "C1", "C2", " C2", "", None, "C3"], ["Ana", "Ben", "", None]
    orders = [order(i, day=days(rnd.randint(0, 9)), rep=rnd.choice(reps), name=rnd.choice(names), code=rnd.choice(codes), balance=str(rnd.randint(0, 99)))
              for i in range(n)]
    visits = [visit(i, day=days(rnd.randint(0, 9)), rep=rnd.choice(reps), name=rnd.choice(names), code=rnd.choice(codes)) for i in range(n // 2)]
    return orders + orders[:5], visits + visits[:5]


def cleaned(spark, orders, visits, keep=()):
    return clean.clean_orders(feed(spark, "order_feed", orders), keep), clean.clean_visits(feed(spark, "visit_feed", visits), keep)


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_visit_before_each_order(spark, seed):
    orders, visits = random_records(seed)
    o, v = cleaned(spark, orders, visits)
    got = {r.order_id: (r.matched_by, r.visit_id, r.visit_date, r.visit_rep, r.days_since_visit) for r in tracing.visit_before_order(o, v).collect()}
    want = {}
    for x in orders:
        before = [y for y in visits if y["report_date"] <= x["report_date"]]
        by_code = [y for y in before if x["customer_code"] and (y["erp_code"] or "").strip() == x["customer_code"]]
        name = (x["customer_name"] or "").strip()
        by_name = [y for y in before if name and (y["shop_name"] or "").strip() == name]
        found = max(by_code or by_name, key=lambda y: (y["report_date"], y["timesheet_id"]), default=None)
        want[x["id"]] = ("none", None, None, None, None) if not found else (
            "code" if by_code else "name", found["timesheet_id"], found["report_date"], found["rep_name"], (x["report_date"] - found["report_date"]).days)
    assert got == want


def plain_master(orders, visits):
    """Groups by repeated merging, then counts."""
    records = {("o", x["id"]): ((x["customer_code"] or "").strip(), (x["customer_name"] or "").strip(), x["sales_rep"], x["report_date"], int(x["balance"])) for x in orders}
    records |= {("v", y["timesheet_id"]): ((y["erp_code"] or "").strip(), (y["shop_name"] or "").strip(), y["rep_name"], y["report_date"], 0) for y in visits}
    label = {}
    nodes = {k: [n for n in (f"code:{r[0]}" if r[0] else None, f"name:{r[1]}" if r[1] else None) if n] for k, r in records.items()}
    for found in nodes.values():
        label |= {n: n for n in found if n not in label}
    while True:
        before = dict(label)
        for found in nodes.values():
            for n in found:
                label[n] = min(label[m] for m in found)
        if before == label:
            break
    groups = defaultdict(list)
    for k, r in records.items():
        if nodes[k]:
            groups[label[nodes[k][0]]].append((k[0], *r))
    first = lambda values: min(((-n, v) for v, n in Counter(v for v in values if v).items()), default=(0, None))[1]
    return {g: (first(r[2] for r in rs), first(r[1] for r in rs), first(r[3] for r in rs), sum(r[0] == "o" for r in rs), sum(r[0] == "v" for r in rs),
                Decimal(sum(r[5] for r in rs)), min(r[4] for r in rs), max(r[4] for r in rs)) for g, rs in groups.items()}, groups


def plain(name):
    kept = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return " ".join("".join(c if c.isalnum() else " " for c in kept).split())


def landed_pages(spark, found):
    return spark.createDataFrame([(START, n, json.dumps(body) if isinstance(body, dict) else body) for n, body in found], "report_date date, page int, body string")


def test_pages_are_read_whole_and_once(spark):
    record = lambda i, **more: {"id": i, "sales_rep": None, "customer_name": " x ", "customer_code": "", "balance": "1,0", "new": [1], **more}
    first = {"data": [record(7), record(5)], "pagination": {"total": 3}}
    found = landed_pages(spark, [(2, {"data": [record(3)]}), (1, first), (1, first), (3, {"data": []}), (4, {"other": 1}), (5, {"data": None})])
    rows = pages.page_records(found, pages.ORDER_PAGE).orderBy("position").collect()
    assert [(r.position, r.id, r.sales_rep, r.customer_name, r.customer_code, r.balance) for r in rows] == [
        (1, 7, None, " x ", "", "1,0"), (2, 5, None, " x ", "", "1,0"), (3, 3, None, " x ", "", "1,0")]


@pytest.mark.parametrize("body", [{"data": [{"id": "seven"}]}, {"data": [{"sales_rep": "Ana"}]}, {"data": 5}, '{"data": [{"id": 1', "<html>", "", None])
def test_a_page_that_does_not_fit_fails_the_job(spark, body):
    with pytest.raises(Exception):
        pages.page_records(landed_pages(spark, [(1, {"data": [{"id": 1}]}), (2, body)]), pages.ORDER_PAGE).collect()


def test_every_run_can_be_read_back_from_the_revisions(spark):
    orders, visits = random_records(6, 60)
    rnd = random.Random(6)
    landed = {}
    for x in orders + visits:  # copies land together; some exactly at 07:00, which that day's run does not see
        key = (x.get("id"), x.get("timesheet_id"))
        landed.setdefault(key, dt.datetime.combine(x["report_date"], dt.time(7)) + dt.timedelta(days=rnd.choice([0, 0, 1, 1, 2, 4]), minutes=rnd.choice([-1, 0, 1, 600])))
        x["landed_at"] = landed[key]
    o, v = cleaned(spark, orders, visits, keep=("landed_at",))
    rows = revisions.summary_revisions(o, v).collect()
    for n in range(1, 17):  # the run of each date, for all days before it
        run = days(n)
        cutoff = F.lit(dt.datetime.combine(run, dt.time(7))).cast("timestamp_ntz")
        seen = [df.where((F.col("landed_at") < cutoff) & (F.col("report_date") < F.lit(run))).drop("landed_at") for df in (o, v)]
        want = summary.rep_summary(match.match_fallback(seen[1], seen[0], grain="rep"), calls.called_orders(seen[1], seen[0])).collect()
        got = [(r[0], r[1], *r[4:]) for r in rows if r.valid_from <= run and (r.valid_to is None or run <= r.valid_to)]
        assert sorted(got, key=str) == sorted(map(tuple, want), key=str)
    for a in rows:  # stretches are as long as they can be
        assert not any(b.valid_from == a.valid_to + dt.timedelta(days=1) and (b[0], b[1], *b[4:]) == (a[0], a[1], *a[4:]) for b in rows if a.valid_to)


def test_stand_ins_hide_texts_and_keep_the_figures(spark):
    orders, visits = random_records(7)
    feeds = feed(spark, "order_feed", orders), feed(spark, "visit_feed", visits)
    shared = sharing.shareable_records(*feeds, secret=b"made up").collect()
    again = sharing.shareable_records(*feeds, secret=b"made up").collect()
    assert sorted(map(str, shared)) == sorted(map(str, again))
    source = {("orders", x["id"]): (x["sales_rep"], x["customer_name"], x["customer_code"]) for x in orders}
    source |= {("visits", y["timesheet_id"]): (y["rep_name"], y["shop_name"], y["erp_code"]) for y in visits}
    assert len(shared) == len(source)
    stand_in = [{}, {}, {}]
    for r in shared:
        for known, old, new in zip(stand_in, source[r.source, r.record_id], (r.rep, r.shop_name, r.shop_code)):
            if not (old or "").strip():
                assert new == old
                continue
            assert new.replace(new.strip(), old.strip()) == old and old.strip() not in new
            assert known.setdefault(old.strip(), new.strip()) == new.strip()
    assert all(len(set(k.values())) == len(k) for k in stand_in)
    other = {r.rep for r in sharing.shareable_records(*feeds).collect() if (r.rep or "").strip()}
    assert not other & {r.rep for r in shared}


def test_forecast_beats_repeating_the_last_week(spark, medium_dir):
    from fieldsales.plans import jobs
    orders = jobs.cleaned_orders(spark, medium_dir)
    today = orders.agg(F.max("report_date")).first()[0]
    rows = forecast.rep_order_forecast(orders, today).collect()
    daily = {(r[0], r[1]): (r[2], float(r[3])) for r in orders.groupBy("report_date", "sales_rep").agg(F.count("*"), F.sum("order_value")).collect()}
    ours, naive = [0, 0], [0, 0]
    start = today - dt.timedelta(days=27)
    for r in rows:
        assert r.orders_forecast >= 0 and r.value_forecast >= 0 and r.is_test == (r.report_date <= today)
        if r.is_test:
            week_before = start - dt.timedelta(days=7 - (r.report_date - start).days % 7)
            for i, (actual, predicted) in enumerate(((r.orders, r.orders_forecast), (float(r.order_value), r.value_forecast))):
                assert actual == pytest.approx(daily.get((r.report_date, r.salesperson), (0, 0))[i])
                ours[i] += (actual - predicted) ** 2
                naive[i] += (actual - daily.get((week_before, r.salesperson), (0, 0))[i]) ** 2
    assert ours[0] <= 0.8 * naive[0] and ours[1] <= naive[1]
    changed = orders.withColumn("order_value", F.when(F.col("report_date") >= F.lit(start), 0).otherwise(F.col("order_value")).cast("decimal(18,2)"))
    again = {(r.report_date, r.salesperson): r.value_forecast for r in forecast.rep_order_forecast(changed, today).where("is_test").collect()}
    assert again == pytest.approx({(r.report_date, r.salesperson): r.value_forecast for r in rows if r.is_test})
