"""Stream jobs over landing folders the tests fill file by file.

Shop names, reps and documents are made up for the tests.  Each test lands
some files, runs the job until it has caught up, lands more (including
copies of records already written) and runs it again on the same
checkpoint, as a restarted job would.
"""

import datetime as dt
from collections import Counter
from pathlib import Path
from fieldsales.plans.daily import  write_rep_rows
from fieldsales.sources import scans
from fieldsales.streaming import ingest, throughput
from tests.test_operators import DAY, DAY2, feed, order, visit


def land(spark, table, rows, folder):
    feed(spark, table, rows).coalesce(1).write.mode("overwrite").parquet(folder)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_orders_survives_restart_and_drops_copies(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "orders"), str(tmp_path / "ck")
    first = [order(i) for i in range(1, 6)] + [order(3)]
    later = [order(i, day=DAY2) for i in range(6, 9)] + [order(2), order(7, day=DAY2)]
    land(spark, "order_feed", first, f"{landing}/a")
    ingest.ingest_orders(spark, landing, out, ck)
    land(spark, "order_feed", later, f"{landing}/b")
    ingest.ingest_orders(spark, landing, out, ck)
    got = spark.read.parquet(out).select(*scans.ORDER_COLUMNS)
    want = scans.typed_orders(feed(spark, "order_feed", first + later)).select(*scans.ORDER_COLUMNS)
    assert rows_of(got) == rows_of(want)
    assert got.count() == 8


def test_ingest_visits_keeps_each_entry_once(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "visits"), str(tmp_path / "ck")
    rows = [visit(i) for i in range(1, 4)]
    land(spark, "visit_feed", rows, f"{landing}/a")
    land(spark, "visit_feed", rows[:1], f"{landing}/b")
    ingest.ingest_visits(spark, landing, out, ck, max_files_per_trigger=1)
    assert sorted(r.visit_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_detail_stream_sets_unreadable_documents_aside(spark, tmp_path):
    landing = str(tmp_path / "landing")
    fetched = dt.datetime(2026, 3, 2, 10, 0)
    docs = [{"order_id": 1, "report_date": DAY, "fetched_at": fetched,
             "body": '{"entries": [{"product_id": 1, "sold_qty": 2.50}]}'},
            {"order_id": 2, "report_date": DAY, "fetched_at": fetched, "body": "<html>gateway timeout</html>"}]
    land(spark, "order_details", docs, f"{landing}/a")
    land(spark, "order_details", docs[:1], f"{landing}/b")
    lines, quarantine = str(tmp_path / "lines"), str(tmp_path / "quarantine")
    ingest.ingest_details(spark, landing, lines, quarantine, str(tmp_path / "ck"), max_files_per_trigger=1)
    got = [(r.order_id, r.item_seq, r.sold_qty) for r in spark.read.parquet(lines).collect()]
    assert got == [(1, 1, "2.50")]
    assert [r.order_id for r in spark.read.parquet(quarantine).collect()] == [2]


def test_landing_throughput_counts_first_landings_per_hour(spark, tmp_path):
    landing = str(tmp_path / "landing")
    rows = [order(1), order(2, day=DAY2), order(3)]
    rows[2]["landed_at"] = dt.datetime(2026, 3, 2, 11, 30)
    land(spark, "order_feed", rows, f"{landing}/a")
    land(spark, "order_feed", rows[:2], f"{landing}/b")
    counts = str(tmp_path / "counts")
    throughput.track_landing_throughput(spark, {"order_feed": landing}, counts, str(tmp_path / "ck"),
                                        max_files_per_trigger=1)
    got = sorted(tuple(r) for r in throughput.landing_throughput(spark, counts).collect())
    assert got == [("order_feed", dt.datetime(2026, 3, 2, 8, 0), 2, 2, DAY),
                   ("order_feed", dt.datetime(2026, 3, 2, 11, 0), 1, 1, DAY)]


def _forget_last_commit(checkpoint: str) -> None:
    """Leave the checkpoint as a job stopped after writing its last batch but before recording it."""
    commits = sorted((p for p in (Path(checkpoint) / "commits").iterdir() if p.name.isdigit()),
                     key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    checksum = last.with_name(f".{last.name}.crc")
    if checksum.exists():
        checksum.unlink()


def test_replayed_batch_is_not_written_twice(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "orders"), str(tmp_path / "ck")
    rows = [order(i) for i in range(1, 6)]
    land(spark, "order_feed", rows, f"{landing}/a")
    ingest.ingest_orders(spark, landing, out, ck)
    _forget_last_commit(ck)
    ingest.ingest_orders(spark, landing, out, ck)
    assert sorted(r.order_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4, 5]


def test_rewritten_day_keeps_nothing_of_reps_who_left(spark, tmp_path):
    path, days = str(tmp_path / "rows"), spark.createDataFrame([(DAY,), (DAY2,)], "report_date date")
    schema = ("report_date date, salesperson string, row_idx int, row_kind string, cell_1 string, cell_2 string, "
              "quantity decimal(18,4), unit_cost decimal(18,4), line_value string")
    rows = lambda *reps: spark.createDataFrame([(d, r, i, "k", "", "", None, None, None) for d, r in reps for i in (0, 1, 2)], schema)
    kept = lambda df: sorted({(r.report_date, r.salesperson) for r in df.collect()})
    write_rep_rows(rows((DAY, "Ana"), (DAY, "Ben"), (DAY, ""), (DAY2, "Ana")), path, days)
    again = write_rep_rows(rows((DAY, "Ana"), (DAY, "")), path, days)
    assert kept(again) == [(DAY, ""), (DAY, "Ana")] and again.count() == 6
