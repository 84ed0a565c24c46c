"""Money and quantity parsing and formatting.

Money arrives as text such as '12,480.50'.  Values are parsed to decimals so
sums are exact and do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsales.functions.text import WHITESPACE, _col

# A decimal number with an optional sign and an optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _number_text(c) -> Column:
    return F.btrim(F.regexp_replace(_col(c), ",", ""), F.lit(WHITESPACE))


def valid_number(c) -> Column:
    """True when the text, commas removed and stripped, reads as a decimal number."""
    return F.coalesce(_number_text(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Commas removed, outer white space stripped, read as a decimal.

    Null, empty or any other text gives 0.  A number too large for the type fails the job, since no total could be right.
    """
    text = _number_text(c)
    dtype = f"decimal({precision},{scale})"
    too_large = F.raise_error(F.concat(F.lit(f"number too large for {dtype}: "), text)).cast(dtype)
    return F.when(F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False)), F.coalesce(text.try_cast(dtype), too_large)).otherwise(F.lit(0).cast(dtype))


def parse_money(c) -> Column:
    """Order value from money text, exact to the cent."""
    return parse_decimal(c, 18, 2)


def line_value(quantity, unit_cost) -> Column:
    """Quantity times unit cost, rounded half up to cents."""
    return F.round(_col(quantity) * _col(unit_cost), 2).cast("decimal(38,2)")


def format_money(c) -> Column:
    """Comma thousands separators and exactly two decimals; null stays null.

    The value is rounded half up to cents first, since format_number alone
    rounds half to even.
    """
    v = _col(c)
    return F.format_number(F.round(v.cast("decimal(38,4)"), 2), 2)


def format_count(c) -> Column:
    """Integer with comma thousands separators; null stays null."""
    return F.format_number(_col(c).cast("long"), 0)


def currency_label(currency, amount) -> Column:
    """Currency code, a space, then the formatted amount; no conversion."""
    return F.concat_ws(" ", F.coalesce(_col(currency), F.lit("MZN")), F.coalesce(format_money(amount), F.lit("")))
