"""Column expressions: string cleaning, money parsing and formatting, date labels, HTML."""

from fieldsales.functions.text import (WHITESPACE, customer_label, rep_key, sanitize_key,
                                        strip_or_blank, strip_product_prefix, strip_ws,
                                        time_spent_label)
from fieldsales.functions.money import (currency_label, format_count, format_money, line_value,
                                         parse_decimal, parse_money, valid_number)

__all__ = [
    "WHITESPACE", "customer_label", "rep_key", "sanitize_key", "strip_or_blank",
    "strip_product_prefix", "strip_ws", "time_spent_label", "currency_label", "format_count",
    "format_money", "line_value", "parse_decimal", "parse_money", "valid_number",
    
]
