"""Incremental ingestion with Structured Streaming.

New export files landing in a folder are picked up by a file stream, typed,
and appended to a keyed table exactly once:

* progress lives in the query's checkpoint, so a restart resumes after the
  last committed micro-batch;
* each micro-batch is deduplicated on the table key and anti-joined against
  the rows already in the table, so a micro-batch replayed after a failure
  (written, but not yet committed in the checkpoint) adds nothing, and a
  reading delivered twice is published once;
* the target is partitioned by the month in the source file's name and a hash
  bucket of its path, and each micro-batch reads back only the months and buckets
  it touches, so new files are not compared with all of history.

Rows that cannot be typed go to a reject table with their reasons.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import SHEET_TIME_FORMATS, plain_number, short_serial, trim_ws, with_time
from lotline.operators.validate import failed_fields

BUCKETS = 16
SCRIBE_NUMBERS = ["needle_no", "scribe_length", "scribe_force", "unseparate", "peeling"]


def bucket_of(col: str, buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def month_of(col: str) -> F.Column:
    """Year and month (yyyyMM) of the first eight-digit date in a file's name, else 0."""
    name = F.substring_index(col, "/", -1)
    return F.coalesce(F.regexp_extract(name, "([0-9]{6})[0-9]{2}", 1).try_cast("int"), F.lit(0))


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stored_keys(table: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """The keys that ``table`` holds in the months and buckets of ``rows``."""
    touched = rows.select("month", "bucket").distinct().collect()
    parts = [F.col(c).isin(sorted({r[c] for r in touched})) for c in ("month", "bucket")]
    return table.filter(parts[0] & parts[1]).select(*keys)


def append_new(batch: DataFrame, table: str, keys, file_col: str = "src_path",
               buckets: int = BUCKETS) -> None:
    """Append the rows of ``batch`` whose key, which holds the file, the table does not have yet."""
    spark = batch.sparkSession
    placed = batch.withColumns({"month": month_of(file_col), "bucket": bucket_of(file_col, buckets)})
    rows = placed.dropDuplicates(list(keys))
    if _table_exists(spark, table):
        rows = rows.join(stored_keys(spark.read.parquet(table), placed, keys), list(keys), "left_anti")
    rows.write.mode("append").partitionBy("month", "bucket").parquet(table)


def typed_particles(df: DataFrame) -> DataFrame:
    """Particle readings with ``res_time`` parsed; ``ok`` marks parsable rows."""
    t = with_time(df, "ts", "res_time", SHEET_TIME_FORMATS)
    return t.withColumn("ok", F.col("ts").isNotNull())


def particle_rows(typed: DataFrame) -> DataFrame:
    return typed.filter("ok").select("src_path", "src_row", F.col("ts").alias("res_time"), "pt_name",
                                     *[f"ch{n}_data" for n in range(1, 7)])


def particle_rejects(typed: DataFrame) -> DataFrame:
    return typed.filter(~F.col("ok")).select(
        "src_path", "src_row", F.lit("particle").alias("stage"),
        F.when(F.col("res_time").isNull(), F.lit("missing time"))
        .otherwise(F.concat(F.lit("unparsable time: "), F.col("res_time"))).alias("reason"))


def typed_scribe(df: DataFrame) -> DataFrame:
    """Scribe records typed; ``ok`` is false when a numeric field is not a number."""
    t = with_time(df.withColumn("failed", failed_fields(SCRIBE_NUMBERS)), "test_time",
                  F.concat(F.col("date"), F.lit(" "), F.col("time")), ("yyyy/M/d H:m:s",), trim=False)
    return t.withColumns({
        "ok": F.size("failed") == 0,
        "serial": short_serial(trim_ws("lot")),
        **{c: plain_number(c) for c in SCRIBE_NUMBERS},
    })


def scribe_rows(typed: DataFrame) -> DataFrame:
    return typed.filter("ok").select("src_path", "record_no", "test_time", "operator", "lot", "serial",
                                     *SCRIBE_NUMBERS)


def scribe_rejects(typed: DataFrame) -> DataFrame:
    return typed.filter(~F.col("ok")).select(
        "src_path", F.col("record_no").alias("src_row"), F.lit("scribe").alias("stage"),
        F.concat(F.lit("not a number: "), F.array_join("failed", ",")).alias("reason"))


def ingest(spark: SparkSession, source_dir: str, schema, table: str, rejects: str,
           checkpoint: str, keys, typed: Callable, rows: Callable, bad: Callable,
           max_files: int = 16, wait: bool = True, every: str | None = None):
    """Run one ingestion pass over the files that have landed.

    By default ``trigger(availableNow=True)`` processes everything present in
    bounded micro-batches and stops (run it on a schedule); with ``every``
    (for example ``"1 minute"``) the query keeps running and is returned.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        t = typed(batch).persist()
        try:
            append_new(rows(t), table, keys)
            append_new(bad(t), rejects, ["stage", "src_path", "src_row"])
        finally:
            t.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    if wait:
        query.awaitTermination()
    return query


def ingest_particles(spark: SparkSession, source_dir: str, schema, table: str, rejects: str,
                     checkpoint: str, **kw):
    """Append typed particle readings once per (src_path, src_row)."""
    return ingest(spark, source_dir, schema, table, rejects, checkpoint, ["src_path", "src_row"],
                  typed_particles, particle_rows, particle_rejects, **kw)


def ingest_scribe(spark: SparkSession, source_dir: str, schema, table: str, rejects: str,
                  checkpoint: str, **kw):
    """Append typed scribe records once per (src_path, record_no)."""
    return ingest(spark, source_dir, schema, table, rejects, checkpoint, ["src_path", "record_no"],
                  typed_scribe, scribe_rows, scribe_rejects, **kw)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table without its partition columns."""
    return spark.read.parquet(table).drop("month", "bucket")
