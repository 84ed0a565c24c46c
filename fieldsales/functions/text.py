"""String expressions for names, codes and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space removed from both ends of names, codes and money text:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.  Spark's trim() removes only U+0020,
# so the set is passed to btrim explicitly.
_WS_RANGES = [(0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
              (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
              (0x3000, 0x3000)]
WHITESPACE = "".join(chr(c) for lo, hi in _WS_RANGES for c in range(lo, hi + 1))

# Java regex character class of the same set, for tests at either end of a value.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{lo:04X}}}-\\x{{{hi:04X}}}" for lo, hi in _WS_RANGES) + "]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove the white space set from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_or_blank(c) -> Column:
    """Null becomes '', then outer white space is removed; case and inner text stay."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WHITESPACE))


def strip_product_prefix(product_id, product_desc) -> Column:
    """Description without one leading '<product_id> - ', compared literally.

    Null id or description become ''.  The prefix is removed only when both
    are non-empty; no regex is used since ids may hold metacharacters.
    """
    pid = F.coalesce(_col(product_id), F.lit(""))
    desc = F.coalesce(_col(product_desc), F.lit(""))
    prefix = F.concat(pid, F.lit(" - "))
    has_prefix = (pid != "") & (desc != "") & desc.startswith(prefix)
    return F.when(has_prefix, desc.substr(F.length(prefix) + 1, F.length(desc))).otherwise(desc)


def rep_key(rep) -> Column:
    """Folder or sheet key of a rep: dots and spaces become '_', cut to 31 characters."""
    return F.substring(F.translate(_col(rep), ". ", "__"), 1, 31)


def customer_label(customer, visit_type) -> Column:
    """Customer name tagged with how it was reached; bare for order-only entries."""
    vt = _col(visit_type)
    suffix = (F.when(vt == "Visited", F.lit(" (visited)"))
              .when(vt == "Called", F.lit(" (called)"))
              .when(vt == "Visited & Called", F.lit(" (visited & called)"))
              .otherwise(F.lit("")))
    return F.concat(F.coalesce(_col(customer), F.lit("")), suffix)


def time_spent_label(time_spent, visit_type) -> Column:
    """'Time Spent: <t>' for visited entries with a non-empty time, else ''."""
    vt = _col(visit_type)
    t = _col(time_spent)
    visited = vt.isin("Visited", "Visited & Called")
    return F.when(visited & t.isNotNull() & (t != ""), F.concat(F.lit("Time Spent: "), t)).otherwise(F.lit(""))


def sanitize_key(c) -> Column:
    """Clean a key the way credentials are cleaned.

    Outer white space, then outer double quotes, then outer single quotes are
    removed, then every character below U+0020 is deleted.
    """
    s = F.btrim(_col(c), F.lit(WHITESPACE))
    s = F.btrim(s, F.lit('"'))
    s = F.btrim(s, F.lit("'"))
    return F.regexp_replace(s, r"[\x00-\x1F]", "")
