"""Field-sales analytics on Spark.

Landed order and visit records are cleaned, matched by shop code with a
fallback to shop name, split into revenue from visits and from calls per
sales rep and day, and turned into ledgers, detail listings, text and HTML
digests.  Every operator is a function from DataFrames to DataFrames (or
Columns to Columns) built on Spark's own functions, so the same code serves
one day or years of history.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
