"""The report's jobs over landed tables in a folder.

Each function takes a session and the folder holding ``order_feed``,
``visit_feed``, ``order_details`` and ``report_requests`` (one Parquet
table each) and returns a DataFrame with the job's columns.  Nothing is
collected; the caller decides when to run the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.functions import rep_key
from fieldsales.operators import (audits, baskets, calls, clean, detail, forecast, identity, ledger, legacy, match, paging,
                                   quality, render, requests, revisions, sharing, shops, summary, tracing, trends)
from fieldsales.plans import daily
from fieldsales.session import materialize, new_work_dir
from fieldsales.sources import scans
from fieldsales.sources.landed import read_table, spread_for_parsing
from fieldsales.sources.sinks import write_days, write_documents

SUMMARY_OUT = ["report_date", "salesperson", "customers_visited", "order_value_from_visits",
               "customers_called", "order_value_from_calls"]


# ---------------------------------------------------------------- inputs

def landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def cleaned_orders(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return clean.clean_orders(landed(spark, data_dir, "order_feed"), keep)


def cleaned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_visits(landed(spark, data_dir, "visit_feed"))


class Day:
    """The cleaned inputs of one data folder and the keyed match built on them.

    Derived frames are built once per instance, so a job that uses one in
    several places holds one plan for it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, orders: DataFrame | None = None,
                 visits: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.orders = orders if orders is not None else cleaned_orders(spark, data_dir)
        self.visits = visits if visits is not None else cleaned_visits(spark, data_dir)
        self._memo: dict[str, DataFrame] = {}

    def _once(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def matched(self, grain: str = "order") -> DataFrame:
        return self._once(f"matched_{grain}", lambda: match.match_fallback(self.visits, self.orders, grain=grain))

    def called(self) -> DataFrame:
        return self._once("called", lambda: calls.called_orders(self.visits, self.orders))

    def summary(self) -> DataFrame:
        return self._once("summary", lambda: summary.rep_summary(self.matched("rep"), self.called())
                          .select(*SUMMARY_OUT))


# ---------------------------------------------------------------- cleaning and matching

def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_orders(spark, data_dir).select(*clean.ORDER_COLUMNS)


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_visits(spark, data_dir).select(*clean.VISIT_COLUMNS)


def join_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return match.join_by_code(d.visits, d.orders).select(
        "report_date", "visit_id", "visit_seq", "sales_rep_visit", "customer_name_visit", "erp_code",
        "order_id", "order_seq", "sales_rep_order", "customer_name_order", "customer_code", "order_value")


def join_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return match.join_by_name(d.visits, d.orders).select(
        "report_date", "visit_id", "visit_seq", "sales_rep_visit",
        F.col("customer_name_visit").alias("customer_name"), "erp_code", "order_id", "order_seq",
        "sales_rep_order", "customer_code", "order_value")


def match_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return Day(spark, data_dir).matched().select("report_date", *match.MATCH_COLUMNS)


def visited_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.visited_names(cleaned_visits(spark, data_dir))


def called_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Day(spark, data_dir).called().select(
        "report_date", "order_id", "order_seq", "sales_rep", "customer_called", "customer_code",
        "order_value")


def rep_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return calls.rep_roster(d.matched("rep"), d.called()).select(
        "report_date", "salesperson", F.col("rep_position").cast("int"))


# ---------------------------------------------------------------- summary

def rep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per day and rep, shops visited and value from visits, shops called and value from calls."""
    return Day(spark, data_dir).summary()


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.kpi_totals(rep_summary(spark, data_dir)).select(
        "report_date", "customers_visited", "customers_called", "total_customers",
        "order_value_from_visits", "order_value_from_calls", "total_revenue")


def summary_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_mode_diff(rep_summary(spark, data_dir), rep_summary_legacy(spark, data_dir))


# ---------------------------------------------------------------- legacy mode

def match_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return legacy.match_positional(d.visits, d.orders).select(
        "report_date", "row_pos", "visit_id", "sales_rep_final", "customer_name_final", "order_id",
        "order_value", "customer_code", "sales_rep_order")


def rep_summary_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary as old reports computed it: positional matching, blank keys matching."""
    d = Day(spark, data_dir)
    return summary.rep_summary(legacy.credited_positional(d.visits, d.orders), d.called()).select(*SUMMARY_OUT)


# ---------------------------------------------------------------- ledger

class Ledger(Day):
    """The keyed match plus everything the per-rep detail listing is built from.

    With ``shared=True`` the ledger is written once to the checkpoint folder as a Parquet
    table, because block offsets and order lines read it along several paths that would
    otherwise recompute the match each time.
    """

    def __init__(self, spark: SparkSession, data_dir: str, shared: bool = False, **inputs):
        super().__init__(spark, data_dir, **inputs)
        self.shared = shared

    def roster(self) -> DataFrame:
        return self._once("roster", lambda: calls.rep_roster(self.matched("rep"), self.called()))

    def entries(self) -> DataFrame:
        def build():
            entries = ledger.customer_ledger(self.matched("rep"), self.called(), self.orders)
            return materialize(entries, "ledger") if self.shared else entries
        return self._once("entries", build)

    def positions(self) -> DataFrame:
        return self._once("positions", lambda: ledger.customer_position(self.entries()))

    def items(self) -> DataFrame:
        return self._once("items", lambda: items(self.spark, self.data_dir))

    def placed(self) -> DataFrame:
        return self._once("placed", lambda: detail.place_orders(self.entries(), self.items()))

    def entry_items(self) -> DataFrame:
        return detail.join_order_items(self.placed(), self.items())

    def offsets(self) -> DataFrame:
        return self._once("offsets", lambda: detail.report_row_offsets(self.positions(), self.placed()))

    def report_rows(self) -> DataFrame:
        return detail.report_rows(self.offsets(), self.placed(), self.items())


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_order_items(landed(spark, data_dir, "order_details"))


def dedup_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.dedup_visits(Day(spark, data_dir).matched("rep")).select(
        "report_date", "salesperson", "customer", "visits", "time_spent", "first_visit_seq",
        "last_visit_seq")


def collect_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.collect_order_ids(cleaned_orders(spark, data_dir)).select(
        "report_date", "salesperson", "customer", "order_ids", "order_count", "order_value")


def classify_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return ledger.classify_contact(d.matched("rep"), d.called(), d.orders).select(
        "report_date", "salesperson", "customer", "visited", "called", "ordered", "visit_type")


def semi_join_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Ledger(spark, data_dir)
    return ledger.semi_join_roster(d.orders, d.roster()).select(
        "report_date", "order_id", "sales_rep", "customer_name")


def customer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).entries().select(
        "report_date", "salesperson", "customer", "visit_type", "time_spent", "order_ids")


def customer_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).positions().select(
        "report_date", "salesperson", "customer", "visit_type", "first_seq",
        F.col("position").cast("int"))


# ---------------------------------------------------------------- order lines and detail rows

def scan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lines of readable documents by day, and the unreadable documents beside them; returns the lines read back."""
    out = new_work_dir(spark, "order_lines")
    documents = materialize(scans.classify_documents(spread_for_parsing(landed(spark, data_dir, "order_details"))), "documents")
    scans.write_typed(scans.document_rejects(documents), f"{out}/quarantine", scans.REJECT_COLUMNS)
    return scans.write_typed(scans.document_lines(documents), f"{out}/lines", scans.ITEM_COLUMNS)


def scan_items_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the unreadable documents by day; returns them read back."""
    rejects = scans.scan_items_tolerant(landed(spark, data_dir, "order_details"))
    return scans.write_typed(rejects, new_work_dir(spark, "quarantine"), scans.REJECT_COLUMNS)


def project_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail.project_line_items(items(spark, data_dir))


def join_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).entry_items().select(
        "report_date", "salesperson", "customer", "order_pos", "order_id", "item_seq",
        F.col("line_no").cast("int"), "product_id", "product_desc", "sold_qty", "unit_cost")


def report_row_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir, shared=True).offsets().select(
        "report_date", "salesperson", "customer", F.col("position").cast("int"), "item_rows", "rows_taken",
        "start_row")


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rep's detail listing as numbered rows."""
    return Ledger(spark, data_dir, shared=True).report_rows().select("report_date", "salesperson", *detail.REPORT_ROW_COLUMNS)


# ---------------------------------------------------------------- documents

def render_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return render.render_text(rep_summary(spark, data_dir))


def render_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    days = landed(spark, data_dir, "report_requests").select("report_date")
    return render.render_html_table(rep_summary(spark, data_dir), days)


def render_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = landed(spark, data_dir, "report_requests")
    s = rep_summary(spark, data_dir)
    tables = render.render_html_table(s, requests_df.select("report_date"))
    digests = materialize(render.render_digest(summary.kpi_totals(s), tables, requests_df).select(
        "report_date", "day_label", "customers_text", "currency", "revenue_text", "html"), "digests")
    write_documents(digests, new_work_dir(spark, "digest_pages"), "html")
    return digests


def rep_detail_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rep's detail listing as a fixed-width text document, stored one file per day and rep."""
    listing = materialize(report_rows(spark, data_dir), "report_rows")
    # Documents are put together again for the caller: a stored table of them is read thousands at a time, which fills the memory.
    documents = render.rep_detail_text(listing)
    write_days(documents.drop("lines"), new_work_dir(spark, "rep_texts"), sub_partitions=["salesperson"], file_format="text")
    return documents


def month_report_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's totals per rep as an HTML table to paste into a spreadsheet."""
    return render.month_report_html(trends.rep_period_totals(rep_summary(spark, data_dir)))


def report_date_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.report_date_tokens(landed(spark, data_dir, "report_requests"))


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.date_labels(landed(spark, data_dir, "report_requests"))


def rep_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    roster = Day(spark, data_dir)
    keyed = calls.rep_roster(roster.matched("rep"), roster.called()).withColumn("rep_key", rep_key("salesperson"))
    return (keyed.groupBy("report_date", "rep_key")
            .agg(F.sort_array(F.collect_list("salesperson")).alias("reps"))
            .withColumn("rep_count", F.size("reps").cast("int"))
            .where(F.col("rep_count") >= 2))


# ---------------------------------------------------------------- requests and paging

def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = scans.typed_orders(landed(spark, data_dir, "order_feed"))
    return requests.filter_orders(landed(spark, data_dir, "report_requests"), typed).select(
        "request_id", "report_date", "order_id", "order_seq", "country_id", "workflow_id", "stage")


def filter_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report request, the cleaned visits of the days its visit date range covers."""
    return requests.filter_visits(landed(spark, data_dir, "report_requests"), cleaned_visits(spark, data_dir)).select(
        "request_id", "report_date", "visit_day", "visit_id", "visit_seq", "sales_rep", "customer_name", "erp_code",
        "time_spent")


def latest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = scans.typed_visits(landed(spark, data_dir, "visit_feed"))
    return paging.latest_visits(typed).select("report_date", "rank", "visit_id", "rep_name", "shop_name",
                                              "erp_code", "timespent")


def page_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = scans.typed_orders(landed(spark, data_dir, "order_feed"))
    return paging.page_orders(typed).select("report_date", "position", "order_id", "sales_rep",
                                            "customer_name", "balance", "page_total", "last_page")


# ---------------------------------------------------------------- data quality

def sanitize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    visits_df = landed(spark, data_dir, "visit_feed").select("timesheet_id", "erp_code").distinct()
    orders_df = landed(spark, data_dir, "order_feed").select("id", "customer_code").distinct()
    return quality.sanitize_keys({"visit_feed.erp_code": visits_df.select("erp_code"),
                                  "order_feed.customer_code": orders_df.select("customer_code")})


def profile_key_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    o = landed(spark, data_dir, "order_feed").select("id", "sales_rep", "customer_name", "customer_code").distinct()
    v = landed(spark, data_dir, "visit_feed").select("timesheet_id", "rep_name", "shop_name", "erp_code").distinct()
    cols = {f"order_feed.{c}": o.select(c) for c in ["sales_rep", "customer_name", "customer_code"]}
    cols.update({f"visit_feed.{c}": v.select(c) for c in ["rep_name", "shop_name", "erp_code"]})
    return quality.profile_key_hygiene(cols).select(
        "column_name", "rows", "null_count", "empty_count", "masked_count", "padded_count", "quoted_count",
        "control_count", "short_count", "min_length", "max_length", "all_set", "any_masked")


def money_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    o = landed(spark, data_dir, "order_feed").select("id", "report_date", "total_value", "amount_paid",
                                                      "balance").distinct()
    return quality.money_parse_audit(o)


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [quality.duplicate_landings(landed(spark, data_dir, "order_feed"), "order_feed", "id"),
             quality.duplicate_landings(landed(spark, data_dir, "visit_feed"), "visit_feed", "timesheet_id"),
             quality.duplicate_landings(landed(spark, data_dir, "order_details"), "order_details", "order_id")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    o = landed(spark, data_dir, "order_feed").select("id", "report_date", "landed_at").distinct()
    v = landed(spark, data_dir, "visit_feed").select("timesheet_id", "report_date", "landed_at").distinct()
    return quality.late_arrivals(o, v).select("report_date", "late_orders", "late_visits", "last_landed_at",
                                              "days_late")


# ---------------------------------------------------------------- audits

def orders_counted_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return audits.orders_counted_twice(audits.credited_orders(d.visits, d.orders), d.called()).select(
        "report_date", "order_id", "matched_rows", "visiting_reps", "sales_rep", "customer_called", "order_value")


def orders_counted_nowhere(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return audits.orders_counted_nowhere(match.matched_orders(d.visits, d.orders), d.called(), d.orders).select(
        "report_date", "order_id", "sales_rep", "customer_name", "customer_code", "order_value")


def repeat_visit_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return audits.repeat_visit_fanout(audits.credited_orders(d.visits, d.orders))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir, orders=cleaned_orders(spark, data_dir, keep=("channel",)))
    return audits.channel_mix(d.orders, match.matched_orders(d.visits, d.orders), d.called()).select(
        "report_date", "channel", "orders", "matched_only", "called_only", "both", "neither", "value")


def visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.visit_conversion(Day(spark, data_dir).matched("rep")).select(
        "report_date", "salesperson", "visits", "code_matched", "name_matched", "unmatched", "conversion")


def shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return audits.shared_customers(d.visits, d.orders).select(
        "report_date", "customer", "reps", "visiting_reps", "ordering_reps")


def call_only_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return audits.call_only_customers(d.called(), d.visits).select(
        "customer", "orders", "value", "first_date", "last_date", "reps")


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return audits.customer_name_variants(d.orders, d.visits).select("code", "names", "name_count", "orders", "visits")


def hot_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.hot_key_profile(cleaned_orders(spark, data_dir))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.classify_documents(spread_for_parsing(landed(spark, data_dir, "order_details")))


def orders_without_details(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _documents(spark, data_dir)
    return audits.orders_without_details(cleaned_orders(spark, data_dir), docs, scans.document_lines(docs)).select(
        "report_date", "order_id", "sales_rep", "order_value", "reason")


def order_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    printable = detail.project_line_items(items(spark, data_dir))
    return audits.order_value_reconciliation(cleaned_orders(spark, data_dir), printable).select(
        "report_date", "order_id", "lines", "lines_value", "order_value", "difference")


def product_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    printable = detail.printable_line(items(spark, data_dir))
    return audits.product_sales_daily(printable).select(
        "report_date", "product_id", "lines", "orders", "quantity", "value")


# ---------------------------------------------------------------- trends and estimates

def rep_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rep_period_totals(rep_summary(spark, data_dir)).select(
        "month", "salesperson", "days_active", "visit_customer_days", "call_customer_days",
        "order_value_from_visits", "order_value_from_calls", "total_value")


def rep_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rep_month_to_date(rep_summary(spark, data_dir))


def top_reps_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_reps_by_revenue(trends.rep_period_totals(rep_summary(spark, data_dir)))


def rep_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rep_customer_history(Ledger(spark, data_dir).entries()).select(
        "salesperson", "customer", "days_listed", "visit_days", "call_days", "order_days", "orders",
        "first_date", "last_date")


def rep_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    # The match feeds the summary and the visit counts, and the summary feeds the dates and the figures; write each once.
    matched = materialize(d.matched("rep").select(
        "report_date", "visit_id", "sales_rep_final", "customer_name_final", "order_value"), "matched")
    totals = materialize(summary.rep_summary(matched, d.called()).select(*SUMMARY_OUT), "summary")
    return trends.rep_daily_activity(totals, matched, d.orders)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_distinct_customers(Day(spark, data_dir).matched("rep"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_order_value_quantiles(cleaned_orders(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Day(spark, data_dir)
    return identity.customer_identity_groups(d.orders, d.visits)


# ---------------------------------------------------------------- shops and products

class Shops:
    """The cleaned records of one data folder, the shop groups they form and the master record of each."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.orders = cleaned_orders(spark, data_dir)
        visits = cleaned_visits(spark, data_dir)
        self.groups = shops.shop_groups(self.orders, visits)
        self.master = shops.shop_master(self.orders, visits, self.groups)
        self.latest = landed(spark, data_dir, "order_feed").agg(F.max("report_date").alias("today"))


def shop_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per shop, from all its codes and spellings."""
    return Shops(spark, data_dir).master


def duplicate_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of shops with nearly the same name that no code or exact name links."""
    return shops.duplicate_shops(Shops(spark, data_dir).master)


def quiet_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops without an order for longer than ever before."""
    s = Shops(spark, data_dir)
    return shops.quiet_shops(s.orders, s.groups, s.master, s.latest)


def new_shop_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the shops won in a month keep ordering in later months, per rep."""
    s = Shops(spark, data_dir)
    return shops.new_shop_retention(s.orders, s.groups, s.master, s.latest)


def visit_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the shop's latest visit up to its day."""
    return tracing.visit_before_order(cleaned_orders(spark, data_dir), cleaned_visits(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in a common order, with their lift."""
    return baskets.products_bought_together(baskets.order_products(project_line_items(spark, data_dir)))


def product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products a shop never ordered that most often go with what it buys."""
    s = Shops(spark, data_dir)
    products = materialize(baskets.order_products(project_line_items(spark, data_dir)), "order_products")
    ordered = (products.join(shops.order_nodes(s.orders).select("order_id", "node"), "order_id").select("node", "product_id").distinct()
               .join(s.groups, "node").select("group_id", "product_id").distinct())
    return baskets.product_suggestions(materialize(ordered, "shop_products"),
                                       materialize(baskets.products_bought_together(products), "product_pairs"), s.master)


def off_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines priced off the product's usual price of the month."""
    return baskets.off_price_lines(detail.printable_line(items(spark, data_dir)), cleaned_orders(spark, data_dir))


def rep_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rep's expected daily orders and value for four weeks, tested on the last four."""
    orders = cleaned_orders(spark, data_dir)
    today = landed(spark, data_dir, "order_feed").agg(F.max("report_date")).first()[0]
    return forecast.rep_order_forecast(orders, today)


# ---------------------------------------------------------------- stored outputs and whole runs

def _feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return (landed(spark, data_dir, "order_feed").select("report_date")
            .unionByName(landed(spark, data_dir, "visit_feed").select("report_date")).distinct())


def write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary partitioned by day under a fresh folder and return it read back."""
    out = new_work_dir(spark, "summary")
    return daily.write_summary_table(rep_summary(spark, data_dir), out, _feed_days(spark, data_dir))


def write_rep_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each rep's detail rows in its own folder per day and return them read back."""
    out = new_work_dir(spark, "rep_rows")
    return daily.write_rep_rows(report_rows(spark, data_dir), out, _feed_days(spark, data_dir))


def digest_from_saved_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary, then build the digest from the stored table alone."""
    out = new_work_dir(spark, "digest_run")
    daily.write_summary_table(rep_summary(spark, data_dir), f"{out}/summary", _feed_days(spark, data_dir))
    docs = daily.digest_from_saved_summary(spark, f"{out}/summary", landed(spark, data_dir, "report_requests"),
                                           f"{out}/digest")
    return docs.select("report_date", "total_customers", "total_revenue", "currency", "revenue_label", "html")


def daily_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily report for every requested day; returns the stored summary."""
    out = new_work_dir(spark, "daily_report")
    return daily.run_daily_report(landed(spark, data_dir, "order_feed"), landed(spark, data_dir, "visit_feed"),
                                  landed(spark, data_dir, "order_details"),
                                  landed(spark, data_dir, "report_requests"), out)


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed orders into a typed table partitioned by day; returns it read back."""
    out = new_work_dir(spark, "orders")
    return scans.write_typed(scans.typed_orders(landed(spark, data_dir, "order_feed")), out, scans.ORDER_COLUMNS)


def scan_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed timesheet entries into a typed table partitioned by day; returns it read back."""
    out = new_work_dir(spark, "visits")
    return scans.write_typed(scans.typed_visits(landed(spark, data_dir, "visit_feed")), out, scans.VISIT_COLUMNS)


def shareable_records(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Store landed orders and visits with stand-ins for reps and shops; returns them read back."""
    records = sharing.shareable_records(landed(spark, data_dir, "order_feed"), landed(spark, data_dir, "visit_feed"), secret)
    return scans.write_typed(records, new_work_dir(spark, "shared_records"), records.columns)


# ---------------------------------------------------------------- reruns

def summary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each day's summary with the runs it holds for; returns them read back."""
    versions = revisions.summary_revisions(cleaned_orders(spark, data_dir, keep=("landed_at",)),
                                           clean.clean_visits(landed(spark, data_dir, "visit_feed"), keep=("landed_at",)))
    return scans.write_typed(versions, new_work_dir(spark, "summary_revisions"), versions.columns)


def summary_at_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary each day's 07:00 run saw, flagged where the full data changed it."""
    orders = cleaned_orders(spark, data_dir, keep=("landed_at",))
    visits = clean.clean_visits(landed(spark, data_dir, "visit_feed"), keep=("landed_at",))
    on_time = F.col("landed_at") < quality.run_cutoff("report_date")
    early = Day(spark, data_dir, orders=orders.where(on_time), visits=visits.where(on_time)).summary()
    full = Day(spark, data_dir, orders=orders, visits=visits).summary()
    return summary.changed_against(early, full)


def override_rerun_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the summary for requests that widen the visit date range to several days."""
    reqs = requests.visit_range_requests(landed(spark, data_dir, "report_requests"))
    orders = cleaned_orders(spark, data_dir, keep=("country_id", "workflow_id"))
    visits = cleaned_visits(spark, data_dir)
    scope = ("request_id", "report_date")
    r_orders = orders.join(reqs.select(*scope, "country_id", "workflow_id"),
                           ["report_date", "country_id", "workflow_id"], "inner")
    r_days = reqs.select(*scope, F.explode(F.sequence("range_start", "range_end")).alias("visit_day"))
    r_visits = (visits.withColumnRenamed("report_date", "visit_day")
                .join(r_days, "visit_day", "inner").drop("visit_day"))
    matched = match.match_fallback(r_visits, r_orders, scope=scope, grain="rep")
    called = calls.called_orders(r_visits, r_orders, scope=scope)
    return summary.rep_summary(matched, called, scope=scope).select("request_id", *SUMMARY_OUT)
