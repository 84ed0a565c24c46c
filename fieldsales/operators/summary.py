"""Per-rep daily summary: shops visited and order value from visits, shops called and value from calls.

The summary is a tagged union of matched and called rows grouped once by
(day, rep).  Distinct counts are taken as a two-level aggregation (first per
rep and name, then per rep) so both distinct counts share one shuffle and
each level is partially aggregated before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE = ("report_date",)

SUMMARY_COLUMNS = ["salesperson", "customers_visited", "order_value_from_visits", "customers_called",
                   "order_value_from_calls"]
MONEY = "decimal(28,2)"


def rep_summary(matched: DataFrame, called: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """One row per roster rep and day; zero-filled.

    Visit credit goes to ``sales_rep_final`` of the matched rows (an order
    matched to two visits counts twice); call credit to the ordering rep.
    """
    visit_part = matched.where(F.col("sales_rep_final").isNotNull()).select(
        *scope, F.col("sales_rep_final").alias("salesperson"), F.lit(True).alias("is_visit"),
        F.col("customer_name_final").alias("name"), F.col("order_value").cast(MONEY).alias("value"))
    call_part = called.where(F.col("sales_rep").isNotNull()).select(
        *scope, F.col("sales_rep").alias("salesperson"), F.lit(False).alias("is_visit"),
        F.col("customer_called").alias("name"), F.col("order_value").cast(MONEY).alias("value"))
    per_name = (visit_part.unionByName(call_part)
                .groupBy(*scope, "salesperson", "is_visit", "name")
                .agg(F.sum("value").alias("value")))
    v = F.col("is_visit")
    zero = F.lit(0).cast(MONEY)
    return (per_name.groupBy(*scope, "salesperson").agg(
        F.count_if(v).alias("customers_visited"),
        F.coalesce(F.sum(F.when(v, F.col("value"))), zero).cast(MONEY).alias("order_value_from_visits"),
        F.count_if(~v).alias("customers_called"),
        F.coalesce(F.sum(F.when(~v, F.col("value"))), zero).cast(MONEY).alias("order_value_from_calls")))


def kpi_totals(summary: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Daily headline figures: sums of per-rep figures, so a shop served by two reps counts twice."""
    wide = "decimal(38,2)"
    return (summary.groupBy(*scope).agg(
        F.sum("customers_visited").alias("customers_visited"),
        F.sum("customers_called").alias("customers_called"),
        F.sum("order_value_from_visits").cast(wide).alias("order_value_from_visits"),
        F.sum("order_value_from_calls").cast(wide).alias("order_value_from_calls"))
        .withColumn("total_customers", F.col("customers_visited") + F.col("customers_called"))
        .withColumn("total_revenue",
                    (F.col("order_value_from_visits") + F.col("order_value_from_calls")).cast(wide)))


def summary_mode_diff(keyed: DataFrame, legacy: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Rows where the keyed and the legacy summary disagree; a rep on one side only always differs."""
    figures = SUMMARY_COLUMNS[1:]
    k = keyed.select(*scope, "salesperson", *[F.col(c).alias(f"keyed_{c}") for c in figures],
                     F.lit(True).alias("_in_keyed"))
    g = legacy.select(*scope, "salesperson", *[F.col(c).alias(f"legacy_{c}") for c in figures],
                      F.lit(True).alias("_in_legacy"))
    both = k.join(g, [*scope, "salesperson"], "full_outer")
    same = F.lit(True)
    for c in figures:
        same = same & F.col(f"keyed_{c}").eqNullSafe(F.col(f"legacy_{c}"))
    differs = F.col("_in_keyed").isNull() | F.col("_in_legacy").isNull() | ~same
    cols = [*scope, "salesperson"]
    for c in figures:
        cols += [f"keyed_{c}", f"legacy_{c}"]
    return both.where(differs).select(*cols)


def changed_against(partial: DataFrame, full: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """``partial`` summary rows flagged ``changed`` where ``full`` differs in a figure or lacks the row."""
    figures = SUMMARY_COLUMNS[1:]
    f = full.select(*scope, "salesperson", *[F.col(c).alias(f"_full_{c}") for c in figures],
                    F.lit(True).alias("_in_full"))
    joined = partial.join(f, [*scope, "salesperson"], "left")
    same = F.col("_in_full").isNotNull()
    for c in figures:
        same = same & F.col(c).eqNullSafe(F.col(f"_full_{c}"))
    return joined.select(*scope, "salesperson", *figures, (~same).alias("changed"))
