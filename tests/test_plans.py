"""Jobs read the landed tables no more often than the result they build on."""

from fieldsales.plans import jobs


def reads(df, column):
    """How often the plan reads the landed table that has ``column``."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation [" in line and column in line for line in plan.splitlines())


def test_positions_need_no_second_match(spark, small_dir):
    contacts = jobs.classify_contact(spark, small_dir)
    positions = jobs.customer_position(spark, small_dir)
    assert reads(contacts, "timesheet_id") > 0
    assert reads(positions, "timesheet_id") <= reads(contacts, "timesheet_id")


def test_order_lines_need_no_second_match(spark, small_dir):
    assert reads(jobs.join_order_items(spark, small_dir), "timesheet_id") <= reads(jobs.classify_contact(spark, small_dir), "timesheet_id")


def test_offsets_and_rows_read_a_stored_ledger(spark, small_dir):
    assert reads(jobs.report_row_offsets(spark, small_dir), "timesheet_id") == 0


def test_rows_move_order_lines_once(spark, small_dir):
    rows = jobs.report_rows(spark, small_dir)
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    parses = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert len(parses) == 1


def test_daily_activity_reads_a_stored_match(spark, small_dir):
    assert reads(jobs.rep_daily_activity(spark, small_dir), "timesheet_id") == 0
