"""Every version of each day's summary, as late records change it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.operators.summary import MONEY, SUMMARY_COLUMNS

FIGURES = SUMMARY_COLUMNS[1:]


def first_run(report_date="report_date", landed_at="landed_at") -> F.Column:
    """The date of the first 07:00 run after the report day that sees a record."""
    return F.greatest(F.date_add(report_date, 1), F.date_add(F.to_date(F.col(landed_at) - F.expr("interval 7 hours")), 1))


def _visit_credits(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """The rows of the keyed match (``match_fallback``), each with the runs that have it.

    A visit takes orders by name until one with its code lands, and has an unmatched row until the first of either.
    """
    def keys(code: str) -> F.Column:
        return F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.when(F.col(c) != "", F.col(c)).alias("k"))
                                   for kind, c in (("code", code), ("name", "customer_name"))]))

    taken = (orders.select("report_date", F.col("sales_rep").alias("order_rep"), F.col("seen").alias("order_seen"), "order_value",
                           keys("customer_code").alias("key")).where("key.k is not null")
             .groupBy("report_date", "key", "order_rep", "order_seen").agg(F.sum("order_value").alias("value")))
    own = ["report_date", "visit_id", "sales_rep", F.col("customer_name").alias("name"), "seen"]
    pairs = (visits.select(*own, keys("erp_code").alias("key")).where("key.k is not null").join(taken, ["report_date", "key"])
             .select("report_date", "visit_id", F.coalesce("sales_rep", "order_rep").alias("salesperson"), "name", "value",
                     F.greatest("seen", "order_seen").alias("since"), F.col("key.kind").alias("kind")))
    alone = visits.select(*own, F.lit("none").alias("kind")).withColumnsRenamed({"sales_rep": "salesperson", "seen": "since"})
    per_visit = Window.partitionBy("report_date", "visit_id")
    by_code, by_name = (F.min(F.when(F.col("kind") == kind, F.col("since"))).over(per_visit) for kind in ("code", "name"))
    until = F.when(F.col("kind") == "name", F.col("by_code")).when(F.col("kind") == "none", F.least("by_code", "by_name"))
    return (pairs.unionByName(alone, allowMissingColumns=True).withColumn("by_code", by_code).withColumn("by_name", by_name)
            .select("report_date", "salesperson", F.lit(True).alias("is_visit"), "name", "value", "since", until.alias("until")))


def _call_credits(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Called orders (``called_orders``), each with the runs that have it: until a visit under its name lands."""
    visited = visits.groupBy("report_date", "customer_name").agg(F.min("seen").alias("until"))
    return orders.join(visited, ["report_date", "customer_name"], "left").select(
        "report_date", F.col("sales_rep").alias("salesperson"), F.lit(False).alias("is_visit"), F.col("customer_name").alias("name"),
        F.col("order_value").alias("value"), F.col("seen").alias("since"), "until")


def summary_revisions(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Per day and rep, the stretches of runs in which the rep's figures stay the same.

    ``orders`` and ``visits`` are cleaned records with ``landed_at``.  Every record is matched once.  What a match adds to
    the figures in its first run and takes away after its last is summed up run by run, so no run is computed
    anew.  ``valid_to`` is null for what still holds.
    """
    o, v = (df.withColumn("seen", first_run()).drop("landed_at") for df in (orders, visits))
    credits = (_visit_credits(o, v).unionByName(_call_credits(o, v))
               .where("salesperson is not null and (until is null or since < until)"))
    value = F.coalesce(F.col("value").cast(MONEY), F.lit(0).cast(MONEY))
    change = F.explode(F.array(F.struct(F.col("since").alias("run"), F.lit(1).alias("rows"), value.alias("value")),
                               F.struct(F.col("until").alias("run"), F.lit(-1).alias("rows"), (-value).alias("value"))))
    shop = ["report_date", "salesperson", "is_visit", "name"]
    per_shop = (credits.select(*shop, change.alias("change")).where("change.run is not null")
                .groupBy(*shop, F.col("change.run").alias("run")).agg(F.sum("change.rows").alias("rows"), F.sum("change.value").alias("value")))
    # A shop counts from its first row to its last.
    rows = F.sum("rows").over(Window.partitionBy(*shop).orderBy("run"))
    shops = (F.col("after") > 0).cast("int") - (F.col("after") > F.col("rows")).cast("int")
    counted = per_shop.withColumn("after", rows).withColumn("shops", shops)
    visit = F.col("is_visit")
    per_run = counted.groupBy("report_date", "salesperson", "run").agg(
        *[F.sum(F.when(which, F.col(c)).otherwise(0)).alias(name)
          for name, which, c in zip(FIGURES, (visit, visit, ~visit, ~visit), ("shops", "value", "shops", "value"))])
    runs = Window.partitionBy("report_date", "salesperson").orderBy("run")
    kinds = ("long", MONEY, "long", MONEY)
    figures = per_run.select("report_date", "salesperson", "run", *[F.sum(c).over(runs).cast(kind).alias(c) for c, kind in zip(FIGURES, kinds)])
    changed = figures.withColumn("before", F.lag(F.struct(*FIGURES)).over(runs)).where(~F.col("before").eqNullSafe(F.struct(*FIGURES)))
    return (changed.withColumn("next_run", F.lead("run").over(runs)).where("customers_visited + customers_called > 0")
            .select("report_date", "salesperson", F.col("run").alias("valid_from"), F.date_sub("next_run", 1).alias("valid_to"), *FIGURES))
