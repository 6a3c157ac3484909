"""The worst particle reading per point and two-hour bucket, as a stream.

Event time is the parsed reading time. The watermark trails the latest time
seen by the lateness bound; a bucket is emitted once, in append mode, when
the watermark passes its end, and later readings for it are dropped. State
holds one partial aggregate per open (point, bucket).

The watermark needs an instant type, so the naive reading time is mapped to
the instant with the same wall clock in UTC; buckets stay aligned to
1970-01-01 00:00 of the naive clock whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import SHEET_TIME_FORMATS, bucket_start, ts_lit, with_time

EPOCH = "1970-01-01 00:00:00"


def as_instant(ts) -> F.Column:
    """A naive time as the instant with the same UTC wall clock; a missing one as 1970-01-01."""
    return F.timestamp_micros(F.coalesce(F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), F.col(ts)), F.lit(0)))


def bucket_peaks(stream: DataFrame, minutes: int = 120, lateness: str = "2 days") -> DataFrame:
    """Streaming bucket peaks: largest ch1_data, ties to the earliest time,
    then the smallest (src_path, src_row)."""
    t = (with_time(stream, "time", "res_time", SHEET_TIME_FORMATS)
         .withColumn("event_time", as_instant("time"))
         .withWatermark("event_time", lateness))
    # Every timed row moves the watermark; rows without a time, a point or a
    # channel-1 value get no ordering, so min_by skips them, and a group with no
    # candidate is dropped after the aggregate. (Filtering them out first would
    # parse each time twice, or be pushed below the watermark and hide them from it.)
    competes = F.col("time").isNotNull() & F.col("pt_name").isNotNull() & F.col("ch1_data").isNotNull()
    order = F.when(competes, F.struct(-F.col("ch1_data"), F.col("time"), F.col("src_path"), F.col("src_row")))
    best = F.min_by(F.struct("time", "ch1_data", "src_path", "src_row"), order)
    agg = (t.groupBy("pt_name", F.window("event_time", f"{minutes} minutes").alias("w"))
           .agg(best.alias("b"))
           .filter(F.col("b").isNotNull()))
    return agg.select("pt_name", bucket_start(F.col("b.time"), minutes).alias("bucket_start"),
                      F.col("b.time").alias("res_time"), F.col("b.ch1_data").alias("ch1_data"),
                      F.col("b.src_path").alias("src_path"), F.col("b.src_row").alias("src_row"))


def run_bucket_peaks(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str,
                     minutes: int = 120, lateness: str = "2 days", max_files: int = 16,
                     every: str | None = None):
    """Append closed buckets to a Parquet table as files land.

    By default one pass processes every landed file and stops (run it on a
    schedule); with ``every`` (for example ``"5 minutes"``) the query keeps
    running and the handle is returned without waiting. The file sink commits
    each micro-batch with its own log, so a restart from the checkpoint
    neither duplicates nor loses buckets.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .parquet(source_dir))
    writer = (bucket_peaks(stream, minutes, lateness).writeStream.format("parquet")
              .outputMode("append").option("path", out_dir)
              .option("checkpointLocation", checkpoint))
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
