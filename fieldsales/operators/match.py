"""Match visits to the same day's orders.

Keyed matching pairs a visit with the orders carrying its shop code and falls
back to the shop name only for visits without any code match; blank keys
never match.  Joins are written as an inner join plus an anti join against
the distinct keys of the order side, rather than a left outer join, so that
adaptive execution can split a hot shop code on either side and the anti
join probes a pre-aggregated, skew-free key set.

``grain='rep'`` pre-aggregates the order side to one row per key and
ordering rep (count and summed value) before the join.  It carries
everything the per-rep summary needs while shipping a handful of rows per
hot key instead of every order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE = ("report_date",)

MATCH_COLUMNS = ["visit_id", "visit_seq", "sales_rep_final", "customer_name_final", "time_spent",
                 "order_id", "order_seq", "order_value", "match_kind"]


def _visit_side(visits: DataFrame, scope, key_col: str | None) -> DataFrame:
    cols = [*scope, "visit_id", "visit_seq", F.col("sales_rep").alias("sales_rep_visit"),
            F.col("customer_name").alias("customer_name_visit"), "erp_code", "time_spent"]
    if key_col is not None:
        k = F.col(key_col)
        cols.append(F.when(k != "", k).alias("_k"))
    return visits.select(*cols)


def _order_side(orders: DataFrame, scope, key: str, grain: str, blank_matches: bool = False) -> DataFrame:
    k = F.col(key)
    valid = k.isNotNull() if blank_matches else (k.isNotNull() & (k != ""))
    side = orders.where(valid).select(
        *scope, k.alias("_k"), "order_id", "order_seq", F.col("sales_rep").alias("sales_rep_order"),
        F.col("customer_name").alias("customer_name_order"), "customer_code", "order_value")
    if grain == "rep":
        side = (side.groupBy(*scope, "_k", "sales_rep_order")
                .agg(F.sum("order_value").alias("order_value"), F.count("*").alias("orders"))
                .withColumn("order_id", F.lit(None).cast("long"))
                .withColumn("order_seq", F.lit(None).cast("long")))
    return side


def _pairs(visits: DataFrame, side: DataFrame, scope) -> tuple[DataFrame, DataFrame]:
    """(visit x order pairs on the key, visits with no partner)."""
    keys = [*scope, "_k"]
    hits = visits.join(side, keys, "inner")
    misses = visits.join(side.select(*keys).distinct(), keys, "left_anti")
    return hits, misses


def join_by_code(visits: DataFrame, orders: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Each visit with the same day's orders whose customer_code equals its erp_code exactly.

    An empty visit code matches nothing, nor does a null order code; a visit
    with no partner keeps one row with null order columns.
    """
    v = _visit_side(visits, scope, "erp_code")
    hits, misses = _pairs(v, _order_side(orders, scope, "customer_code", "order"), scope)
    return hits.unionByName(misses, allowMissingColumns=True).drop("_k")


def join_by_name(visits: DataFrame, orders: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Each visit with the same day's orders under the same stripped name; '' matches nothing."""
    v = _visit_side(visits, scope, "customer_name")
    hits, misses = _pairs(v, _order_side(orders, scope, "customer_name", "order"), scope)
    return hits.unionByName(misses, allowMissingColumns=True).drop("_k")


def matched_orders(visits: DataFrame, orders: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """The order_id of each order that ``match_fallback`` gives to any visit, found without pairing visits and orders."""
    def keys(df: DataFrame, column: str) -> DataFrame:
        return df.where(F.col(column) != "").select(*scope, column).distinct()

    codes = keys(orders, "customer_code").withColumnRenamed("customer_code", "erp_code")
    by_name = visits.join(codes, [*scope, "erp_code"], "left_anti")  # a visit with a code match takes none by name
    visited = keys(visits, "erp_code").withColumnRenamed("erp_code", "customer_code")
    return (orders.join(visited, [*scope, "customer_code"], "left_semi").select("order_id")
            .union(orders.join(keys(by_name, "customer_name"), [*scope, "customer_name"], "left_semi").select("order_id"))
            .distinct())


def _finalise(df: DataFrame, kind: str) -> DataFrame:
    if "sales_rep_order" not in df.columns:
        df = (df.withColumn("sales_rep_order", F.lit(None).cast("string"))
              .withColumn("order_id", F.lit(None).cast("long"))
              .withColumn("order_seq", F.lit(None).cast("long"))
              .withColumn("order_value", F.lit(None).cast("decimal(18,2)")))
    return (df.withColumn("match_kind", F.lit(kind))
            .withColumn("sales_rep_final", F.coalesce("sales_rep_visit", "sales_rep_order"))
            .withColumn("customer_name_final", F.col("customer_name_visit")))


def _taken(orders: DataFrame, scope, key: str, kind: str) -> DataFrame:
    """Orders with the key, summed up per key and ordering rep."""
    return (orders.where(F.col(key) != "").groupBy(*scope, _shared_key(key).alias("_k"), F.col("sales_rep").alias(f"_{kind}_rep"))
            .agg(F.sum("order_value").alias(f"_{kind}_value"), F.count("*").alias(f"_{kind}_orders")))


def _shared_key(key: str) -> Column:
    return F.when(F.col(key) != "", F.concat(F.lit("k"), F.col(key)))


def _match_by_rep(visits: DataFrame, orders: DataFrame, scope) -> DataFrame:
    """Keyed match at (visit, ordering rep) grain.

    Orders are reduced to one row per (day, key, rep) before the shuffle, so a
    hot shop code ships a handful of rows.  A visit that has nothing to look up
    is sent by its own id, which is no key of any order, so such visits are spread evenly.
    """
    own = F.col("visit_id").cast("string")
    by_code, by_name = F.col("_code_orders").isNotNull(), F.col("_name_orders").isNotNull()
    v = visits.select(*scope, "visit_id", "visit_seq", F.col("sales_rep").alias("sales_rep_visit"),
                      F.col("customer_name").alias("customer_name_visit"), "erp_code", "time_spent",
                      F.coalesce(_shared_key("erp_code"), own).alias("_k"))
    coded = v.join(_taken(orders, scope, "customer_code", "code"), [*scope, "_k"], "left").withColumn(
        "_k", F.coalesce(F.when(~by_code, _shared_key("customer_name_visit")), own))
    return (coded.join(_taken(orders, scope, "customer_name", "name"), [*scope, "_k"], "left")
            .withColumn("match_kind", F.when(by_code, "code").when(by_name, "name").otherwise("none"))
            .withColumns({name: F.coalesce(f"_code_{part}", f"_name_{part}")
                          for name, part in (("sales_rep_order", "rep"), ("order_value", "value"), ("orders", "orders"))})
            .withColumn("sales_rep_final", F.coalesce("sales_rep_visit", "sales_rep_order"))
            .withColumn("customer_name_final", F.col("customer_name_visit"))
            .withColumn("order_id", F.lit(None).cast("long"))
            .withColumn("order_seq", F.lit(None).cast("long"))
            .drop("_k", *[f"_{kind}_{part}" for kind in ("code", "name") for part in ("rep", "value", "orders")]))


def match_fallback(visits: DataFrame, orders: DataFrame, scope: Sequence[str] = SCOPE,
                   grain: str = "order") -> DataFrame:
    """Code match first, name match only for visits without a code match, else one unmatched row.

    Every visit appears; code and name matches never mix for one visit.
    ``sales_rep_final`` is the visit's rep, or the order's when the visit's is
    null; ``customer_name_final`` is the visit's stripped name.
    """
    if grain == "rep":
        return _match_by_rep(visits, orders, scope)
    v_code = _visit_side(visits, scope, "erp_code")
    code_hits, no_code = _pairs(v_code, _order_side(orders, scope, "customer_code", grain), scope)
    v_name = no_code.drop("_k").withColumn(
        "_k", F.when(F.col("customer_name_visit") != "", F.col("customer_name_visit")))
    name_hits, no_match = _pairs(v_name, _order_side(orders, scope, "customer_name", grain), scope)
    out = (_finalise(code_hits, "code")
           .unionByName(_finalise(name_hits, "name"))
           .unionByName(_finalise(no_match, "none"), allowMissingColumns=True))
    return out.drop("_k")
