"""Typed reads of the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table under its declared schema (Parquet, one folder or file per table)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def require_filled(df: DataFrame, columns) -> DataFrame:
    """Fail the job on a record missing a column it must always carry."""
    checks = [F.assert_true(F.col(c).isNotNull(), f"landed record without {c}") for c in columns]
    if not checks:
        return df
    # Each check is null when it passes and raises otherwise, so the filter keeps every row.
    return df.where(F.coalesce(*checks).isNull())


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores before CPU-heavy parsing when it arrives in fewer partitions.

    A table stored as a few large row groups is read by a few tasks only;
    parsing its documents would then run on a few cores.  Large inputs
    arrive in many more partitions than there are cores and are left as
    they are, so this never adds a shuffle at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df

