"""Landing throughput as a stream: records per clock hour of landing and per source.

Both feeds are read as streams and their first landings counted per
(source, hour of ``landed_at``, report day) in streaming state.  The query
runs in update mode: each batch emits the groups whose counts changed, and a
batch writer stores them in a folder partitioned by batch id, overwriting
only its own batch's partition, so a batch replayed after a failure writes
the same rows again instead of adding to them.  The report reads the latest
count of every group and rolls the report days up per hour.  No hour is ever
closed, so records count whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from fieldsales.sources.sinks import read_partitioned
from fieldsales.streaming.landing import drop_repeated_landings, read_landing_stream, run, start_options

# Landed table -> its record key.
FEED_KEYS = {"order_feed": "id", "visit_feed": "timesheet_id"}

COUNTS_SCHEMA = StructType([
    StructField("source", StringType()), StructField("window_start", TimestampNTZType()),
    StructField("report_date", DateType()), StructField("records", LongType()),
    StructField("batch_id", LongType()),
])


def hourly_landing_counts(spark: SparkSession, landing_dirs: dict[str, str],
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming counts of first landings per source, landing hour and report day.

    ``landing_dirs`` maps a landed table name (``order_feed``, ``visit_feed``)
    to the folder its files land in.
    """
    feeds = [read_landing_stream(spark, path, table, max_files_per_trigger)
             .select(F.lit(table).alias("source"), F.col(FEED_KEYS[table]).alias("record_key"),
                     "report_date", "landed_at")
             for table, path in landing_dirs.items()]
    landed = feeds[0]
    for feed in feeds[1:]:
        landed = landed.unionByName(feed)
    first = drop_repeated_landings(landed, ["source", "record_key"], "landed_at")
    return (first.groupBy("source", F.date_trunc("hour", "landed_at").cast("timestamp_ntz").alias("window_start"), "report_date")
            .agg(F.count("*").alias("records")))


def _store_batch(counts_dir: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.select("source", "window_start", "report_date",
                      "records", F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(counts_dir))
    return store


def track_landing_throughput(spark: SparkSession, landing_dirs: dict[str, str], counts_dir: str,
                             checkpoint_dir: str, available_now: bool = True,
                             interval: str = "1 minute", max_files_per_trigger: int | None = None):
    """Run the counting stream, storing changed group counts under ``counts_dir``."""
    counts = hourly_landing_counts(spark, landing_dirs, max_files_per_trigger)
    writer = counts.writeStream.outputMode("update").queryName("landing_throughput").foreachBatch(
        _store_batch(counts_dir))
    query = start_options(writer, checkpoint_dir, available_now, interval).start()
    return run(query) if available_now else query


def landing_throughput(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Records, report days touched and the oldest report day, per source and landing hour."""
    stored = read_partitioned(spark, counts_dir, COUNTS_SCHEMA)
    latest = (stored.groupBy("source", "window_start", "report_date")
              .agg(F.max_by("records", "batch_id").alias("records")))
    return (latest.groupBy("source", "window_start")
            .agg(F.sum("records").cast("long").alias("records"),
                 F.count("*").cast("long").alias("report_dates"),
                 F.min("report_date").alias("oldest_report_date")))
