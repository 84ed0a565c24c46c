"""Data-quality profiles of the landed feeds: key hygiene, money text, repeats and late landings.

Profiles report counts only, never the values themselves (except the
per-value sanitising table, which exists to show each raw key's clean form).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.functions import WHITESPACE, parse_money, sanitize_key, valid_number
from fieldsales.functions.text import WHITESPACE_CLASS, strip_ws

MIN_KEY_LENGTH = 4
MIN_TOKEN_LENGTH = 50


def sanitize_keys(columns: dict[str, DataFrame], min_len: int = MIN_KEY_LENGTH) -> DataFrame:
    """Per column and distinct raw value: the clean form or a reject reason, and the rows holding it.

    ``columns`` maps a column name to a one-column frame of its values, one row
    per distinct source row.
    """
    parts = [df.select(F.lit(name).alias("column_name"), F.col(df.columns[0]).alias("raw_value"))
             for name, df in columns.items()]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    counted = values.groupBy("column_name", "raw_value").agg(F.count("*").alias("rows"))
    raw = F.col("raw_value")
    cleaned = sanitize_key(raw)
    reason = (F.when(raw.isNull() | (raw == ""), F.lit("empty"))
              .when(cleaned.startswith("***"), F.lit("masked"))
              .when(F.length(cleaned) < min_len, F.lit("too_short")))
    return (counted.withColumn("reason", reason)
            .withColumn("clean_value", F.when(F.col("reason").isNull(), cleaned))
            .select("column_name", "raw_value", "clean_value", "reason", "rows"))


def profile_key_hygiene(columns: dict[str, DataFrame], min_len: int = MIN_TOKEN_LENGTH) -> DataFrame:
    """Counts of the defects that break matching, per profiled column; no value is output."""
    parts = [df.select(F.lit(name).alias("column_name"), F.col(df.columns[0]).alias("v"))
             for name, df in columns.items()]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    v = F.col("v")
    padded = v.rlike(f"^{WHITESPACE_CLASS}") | v.rlike(f"{WHITESPACE_CLASS}$")
    return (values.groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(v.isNull()).alias("null_count"),
        F.count_if(v == "").alias("empty_count"),
        F.count_if(v.startswith("***")).alias("masked_count"),
        F.count_if(padded).alias("padded_count"),
        F.count_if(v.startswith('"') | v.startswith("'")).alias("quoted_count"),
        F.count_if(v.rlike(r"[\x00-\x1F]")).alias("control_count"),
        F.count_if(v.isNotNull() & (F.length(v) < min_len)).alias("short_count"),
        F.min(F.length(v)).cast("int").alias("min_length"),
        F.max(F.length(v)).cast("int").alias("max_length"))
        .withColumn("all_set", (F.col("null_count") + F.col("empty_count")) == 0)
        .withColumn("any_masked", F.col("masked_count") > 0))


def money_parse_audit(orders: DataFrame, fields=("total_value", "amount_paid", "balance")) -> DataFrame:
    """Per day and money field: missing, blank, unparseable and negative values, and their parsed sum."""
    stacked = None
    for f in fields:
        part = orders.select("report_date", F.lit(f).alias("field"), F.col(f).alias("v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    v = F.col("v")
    blank = v.isNotNull() & (strip_ws(v) == "")
    parsed = parse_money(v)
    return stacked.groupBy("report_date", "field").agg(
        F.count("*").alias("rows"),
        F.count_if(v.isNull()).alias("null_count"),
        F.count_if(blank).alias("empty_count"),
        F.count_if(v.isNotNull() & ~blank & ~valid_number(v)).alias("unparseable_count"),
        F.count_if(parsed < 0).alias("negative_count"),
        F.coalesce(F.sum(parsed), F.lit(0)).cast("decimal(38,2)").alias("parsed_sum"))


def duplicate_landings(table: DataFrame, source: str, id_col: str) -> DataFrame:
    """Record ids landed in two or more rows, with the number of copies and whether they are identical."""
    exact = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    # A checksum stands for the row, so document bodies are not shuffled.
    rows = table.select(id_col, "report_date", F.xxhash64(F.to_json(F.struct(*table.columns), exact)).alias("_row"))
    return (rows.groupBy(id_col).agg(
        F.count("*").alias("copies"), F.min("report_date").alias("report_date"),
        (F.min("_row") == F.max("_row")).alias("identical"))
        .where(F.col("copies") >= 2)
        .select(F.lit(source).alias("source"), F.col(id_col).alias("record_id"), "report_date", "copies", "identical"))


def run_cutoff(report_date) -> F.Column:
    """When a day's report runs: 07:00 on the following day."""
    d = F.col(report_date) if isinstance(report_date, str) else report_date
    return F.to_timestamp_ntz(F.date_add(d, 1)) + F.expr("INTERVAL 7 HOURS")


def late_arrivals(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Per day, records landed at or after the day's run, and the latest landing of the day."""
    both = (orders.select("report_date", "landed_at", F.lit(True).alias("is_order"))
            .unionByName(visits.select("report_date", "landed_at", F.lit(False).alias("is_order"))))
    late = F.col("landed_at") >= run_cutoff("report_date")
    return (both.groupBy("report_date").agg(
        F.count_if(late & F.col("is_order")).alias("late_orders"),
        F.count_if(late & ~F.col("is_order")).alias("late_visits"),
        F.max("landed_at").alias("last_landed_at"))
        .where((F.col("late_orders") + F.col("late_visits")) > 0)
        .withColumn("days_late", F.datediff(F.to_date("last_landed_at"), F.col("report_date")).cast("int")))


__all__ = ["WHITESPACE", "sanitize_keys", "profile_key_hygiene", "money_parse_audit",
           "duplicate_landings", "late_arrivals", "run_cutoff"]
