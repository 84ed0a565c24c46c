"""Column names that no input column clashes with."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(wanted: str, *frames: DataFrame) -> str:
    """``wanted``, with underscores added until none of the frames has such a column in any letter case."""
    taken = {c.lower() for df in frames for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
