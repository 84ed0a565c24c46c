"""Intermediate tables whose shuffle files do not outlive them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fieldsales.session import materialize, new_work_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    return _setting(spark, _FREE_SHUFFLES, "true")


def small_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> AbstractContextManager[None]:
    """Tables written inside hand Python about ``most_bytes`` of rows at a time, a longer row alone.

    For steps that need many times the memory of their input, whose rows may be long.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(most_bytes))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and go on from there; its shuffle files are removed right after.

    For steps that shuffle much: otherwise the files of all steps of a job add up on the executors' disks.
    """
    with _shuffles_freed(df.sparkSession):
        return materialize(df, name)


class Replaced:
    """A table that a loop writes anew in each turn; the copy before goes once the new one is complete."""

    def __init__(self, name: str):
        self._name = name
        self._path: str | None = None

    def store(self, df: DataFrame, **options: str) -> DataFrame:
        spark, old = df.sparkSession, self._path
        path = new_work_dir(spark, self._name)
        with _shuffles_freed(spark):
            df.write.options(**options).parquet(path)
        self._remove(spark, old)
        self._path = path
        return spark.read.parquet(path)

    def drop(self, spark: SparkSession) -> None:
        """Remove the last copy, which nothing reads any more."""
        self._remove(spark, self._path)
        self._path = None

    @staticmethod
    def _remove(spark: SparkSession, path: str | None) -> None:
        if path:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
