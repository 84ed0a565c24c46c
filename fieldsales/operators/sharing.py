"""Landed records with stand-ins for reps and shops, to hand to outsiders."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.functions.text import WHITESPACE


def _stand_in(secret: bytes, kind: str):
    """Replace the text between outer white space by its keyed hash.

    The secret travels inside the function, so no plan, log or table shows it.
    """
    blank = WHITESPACE

    def of(text):
        inner = text.strip(blank)
        if not inner:
            return text
        start = text.index(inner)
        mark = hmac.new(secret, f"{kind}:{inner}".encode(), hashlib.sha256).hexdigest()
        return text[:start] + mark + text[start + len(inner):]

    def replace(texts: pd.Series) -> pd.Series:
        known = {t: of(t) for t in texts.dropna().unique()}
        return texts.map(known)

    return F.pandas_udf(replace, "string").asNondeterministic()


def shareable_records(order_feed: DataFrame, visit_feed: DataFrame, secret: bytes | None = None) -> DataFrame:
    """Distinct orders and visits in one layout, with stand-ins for reps, shop names and shop codes.

    Equal texts of a kind get equal stand-ins in both feeds, so the records give the same report figures.  Null, blank
    texts and outer white space stay.  Without ``secret`` a run draws its own; with the same one, later copies get the same stand-ins.
    """
    secret = secret or secrets.token_bytes(32)
    none = F.lit(None).cast("string")

    def layout(feed: DataFrame, source: str, key: str, rep: str, name: str, code: str, balance: Column, timespent: Column) -> DataFrame:
        return feed.select(F.lit(source).alias("source"), "report_date", F.col(key).alias("record_id"), "feed_seq", F.col(rep).alias("rep"),
                           F.col(name).alias("shop_name"), F.col(code).alias("shop_code"), balance.alias("balance"),
                           timespent.alias("timespent")).distinct()

    records = (layout(order_feed, "orders", "id", "sales_rep", "customer_name", "customer_code", F.col("balance"), none)
               .unionByName(layout(visit_feed, "visits", "timesheet_id", "rep_name", "shop_name", "erp_code", none, F.col("timespent"))))
    hidden = {c: _stand_in(secret, c)(F.col(c)) for c in ("rep", "shop_name", "shop_code")}
    return records.withColumns(hidden)
