"""Scriber and cleaver CSV jobs: lot fields, batch summaries and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import (
    SLASH_MARK_FORMATS,
    excel_day,
    label_number,
    plain_number,
    short_serial,
    trim_ws,
)
from lotline.operators.aggregate import batch_summary, latest_per_key
from lotline.operators.counting import UNCOUNTED, Uncounted
from lotline.operators.enrich import enrich_lots, unmatched_lots
from lotline.operators.validate import cast_fields, coerce_numeric, recent_condition
from lotline.plans.serials import SCRIBE_NUMBERS, with_scribe_time
from lotline.plans.sputter import start_mark
from lotline.sources.tables import Tables
from lotline.plans import duck as _d

AS_OF = "2027-01-01 00:00:00"
OPERATION = "SCRIBE_CLEAVE"
SOURCE_COLUMNS = ["src_path", "record_no", "date", "time", "operator", "scriber", "cleaving",
                  "lot", "needle_maker", *SCRIBE_NUMBERS]


def typed_scribe(scribe: DataFrame) -> DataFrame:
    """Scribe rows with ``test_time`` from date and time (yyyy/M/d H:m:s)."""
    return with_scribe_time(scribe, "test_time", ("yyyy/M/d H:m:s",), trim=False)


def typed_export(scribe: DataFrame) -> DataFrame:
    """Records as scanned from the exports with a time and numbers; what can't be typed is NULL."""
    return typed_scribe(scribe).select(
        "src_path", "record_no", "test_time", "operator", "scriber", "cleaving", "lot", "needle_maker",
        *[plain_number(c).alias(c) for c in SCRIBE_NUMBERS], "mtime")


def lot_fields(scribe: DataFrame) -> DataFrame:
    """Serial from the lot code and tool numbers from the scriber and cleaver labels."""
    return scribe.select("src_path", "record_no", "lot", short_serial("lot").alias("serial"),
                         label_number("scriber").alias("scriber_no"),
                         label_number("cleaving").alias("cleaver_no"))


def summaries(scribe: DataFrame) -> DataFrame:
    """Per batch: first and last time, first lot and operator, representative serial."""
    s = batch_summary(typed_scribe(scribe), "src_path", "test_time", "record_no")
    return s.withColumn("serial", short_serial("first_lot"))


def pointers(scribe: DataFrame, operation: str = OPERATION) -> DataFrame:
    """The pointer record of each batch: table name, time range, serial, lot, operator."""
    s = summaries(scribe)
    return s.select("src_path", F.lit(f"tbl_{operation}").alias("table_name"),
                    F.lit("Table").alias("data_type"), "start_time", "end_time", "serial",
                    F.col("first_lot").alias("lot"), F.col("first_operator").alias("operator"))


def monthly_batch(scribe: DataFrame, as_of=AS_OF) -> DataFrame:
    """Last calendar month's complete records, typed, with tool numbers."""
    t = typed_scribe(scribe.dropna(how="any", subset=SOURCE_COLUMNS))
    t = t.filter(F.col("test_time").isNotNull()
                 & recent_condition("test_time", as_of, months=1, grain="month")
                 & (F.trunc(F.to_date("test_time"), "month")
                    < F.trunc(F.lit(str(as_of)[:10]).cast("date"), "month")))
    t = coerce_numeric(t, SCRIBE_NUMBERS, on_bad="drop")
    return t.select("test_time", "operator", label_number("scriber").alias("scriber_no"),
                    label_number("cleaving").alias("cleaver_no"), "lot", "needle_maker",
                    *SCRIBE_NUMBERS, "src_path", "record_no")


def scribe_records(scribe: DataFrame, lots: DataFrame, cutoff,
                   watch: Uncounted = UNCOUNTED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(documents, rejects, unmatched) of the scribe job since ``cutoff``.

    The serial is characters 5-9 of the trimmed lot; a numeric field that is
    not a plain number rejects the record; the last record per
    (serial, test_time) by (src_path, record_no) wins.
    """
    t = typed_scribe(watch(scribe, "read"))
    t = watch(t.filter(F.col("test_time") >= F.lit(cutoff).cast("timestamp_ntz")), "before_mark")
    t = t.withColumn("lot", trim_ws("lot")).filter(F.col("lot").isNotNull())
    t = watch(t, "no_lot").withColumn("serial", short_serial("lot"))
    missing = unmatched_lots(t, lots).select("src_path", "record_no", "serial")
    typed = cast_fields(watch(enrich_lots(t, lots, require_lot9=True), "unmatched_lot"), SCRIBE_NUMBERS)
    cols = ["serial", "test_time", "part_number", "lot9", "lot", "operator", "scriber",
            "cleaving", "needle_maker", *SCRIBE_NUMBERS, "src_path", "record_no"]
    kept = watch(typed.filter("ok"), "rejected").select(*cols)
    docs = watch(latest_per_key(kept, ["serial", "test_time"], columns=cols, order=("src_path", "record_no")), "replaced")
    out = docs.select(*cols[:-2], excel_day("test_time").alias("excel_day"),
                      F.col("record_no").alias("sort_number"), "src_path", "record_no")
    return out, typed.filter(~F.col("ok")), missing


# ---- entry points ----------------------------------------------------------

def scribe_lot_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serial and tool numbers of each scribe record."""
    return lot_fields(Tables(spark, base_dir).scribe_rows)


def scribe_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of each scribe CSV batch."""
    return summaries(Tables(spark, base_dir).scribe_rows).select(
        "src_path", "start_time", "end_time", "first_lot", "first_operator", "serial", "rows")


def pointer_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pointer records of the scribe CSV batches."""
    return pointers(Tables(spark, base_dir).scribe_rows)


def scribe_monthly_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last month's complete scribe records."""
    return monthly_batch(Tables(spark, base_dir).scribe_rows)


def scribe_unmatched_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scribe records since the mark whose serial the lot master does not know."""
    t = Tables(spark, base_dir)
    cutoff = start_mark(t.job_marks, "scribe_records", AS_OF, 15, SLASH_MARK_FORMATS)
    _, _, missing = scribe_records(t.scribe_rows, t.lot_master, cutoff)
    return missing


def scribe_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scribe documents since the saved mark (default look-back 15 days)."""
    t = Tables(spark, base_dir)
    cutoff = start_mark(t.job_marks, "scribe_records", AS_OF, 15, SLASH_MARK_FORMATS)
    docs, _, _ = scribe_records(t.scribe_rows, t.lot_master, cutoff)
    return docs.drop("record_no")


# ---- reference SQL (DuckDB), stating the same results ------------------------

_SCRIBE_TT = _d.parse("date || ' ' || time", ("yyyy/M/d H:m:s",), do_trim=False)
_ST = f"(SELECT *, {_SCRIBE_TT} AS tt FROM scribe_rows)"


def _label(x: str) -> str:
    return f"nullif(regexp_extract({x}, '\\.([0-9]+)', 1), '')"


SCRIBE_LOT_FIELDS_SQL = f"""
SELECT src_path, record_no, lot, substr(lot, 5, 5) AS serial, {_label('scriber')} AS scriber_no,
       {_label('cleaving')} AS cleaver_no FROM scribe_rows
"""

SCRIBE_BATCH_SUMMARY_SQL = f"""
SELECT src_path, min(tt) AS start_time, max(tt) AS end_time, arg_min(lot, record_no) AS first_lot,
       arg_min(operator, record_no) AS first_operator, substr(arg_min(lot, record_no), 5, 5) AS serial,
       count(*) AS rows
FROM {_ST} s WHERE tt IS NOT NULL GROUP BY src_path
"""

POINTER_MANIFESTS_SQL = f"""
SELECT src_path, 'tbl_SCRIBE_CLEAVE' AS table_name, 'Table' AS data_type, min(tt) AS start_time,
       max(tt) AS end_time, substr(arg_min(lot, record_no), 5, 5) AS serial, arg_min(lot, record_no) AS lot,
       arg_min(operator, record_no) AS operator
FROM {_ST} s WHERE tt IS NOT NULL GROUP BY src_path
"""

SCRIBE_MONTHLY_BATCH_SQL = f"""
SELECT tt AS test_time, operator, {_label('scriber')} AS scriber_no, {_label('cleaving')} AS cleaver_no, lot,
       needle_maker, {", ".join(f"{_d.plain(c)} AS {c}" for c in SCRIBE_NUMBERS)}, src_path, record_no
FROM {_ST} s
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in SOURCE_COLUMNS)} AND tt IS NOT NULL
  AND tt >= TIMESTAMP '2026-12-01 00:00:00' AND tt < TIMESTAMP '2027-01-01 00:00:00'
  AND {" AND ".join(f"{_d.plain(c)} IS NOT NULL" for c in SCRIBE_NUMBERS)}
"""


def scribe_documents_sql(since: str) -> str:
    """The scribe documents from the time that the SQL expression ``since`` gives."""
    return f"""
WITH m AS (SELECT {since} AS cutoff),
c AS (SELECT s.*, {_d.trim('s.lot')} AS tlot, substr({_d.trim('s.lot')}, 5, 5) AS key_serial
      FROM {_ST} s, m WHERE s.tt >= m.cutoff AND s.lot IS NOT NULL),
j AS (SELECT c.*, l.part_number, l.lot9 FROM c JOIN lot_master l ON c.key_serial = l.serial
      WHERE l.part_number IS NOT NULL AND l.lot9 IS NOT NULL
        AND NOT ({" OR ".join(_d.failed(x) for x in SCRIBE_NUMBERS)})),
r AS (SELECT *, row_number() OVER (PARTITION BY key_serial, tt ORDER BY src_path DESC, record_no DESC) AS rn FROM j)
SELECT key_serial AS serial, tt AS test_time, part_number, lot9, tlot AS lot, operator, scriber, cleaving,
       needle_maker, {", ".join(f"{_d.plain(c)} AS {c}" for c in SCRIBE_NUMBERS)},
       {_d.excel_day('tt')} AS excel_day, record_no AS sort_number, src_path
FROM r WHERE rn = 1
"""


SCRIBE_DOCUMENTS_SQL = scribe_documents_sql(f"""coalesce((SELECT {_d.parse('mark', ('yyyy/M/d H:m:s', 'yyyy/M/d H:m'), do_trim=False)}
    FROM job_marks WHERE job = 'scribe_records'),
    TIMESTAMP '2026-12-17 00:00:00')""")

SCRIBE_UNMATCHED_RECORDS_SQL = f"""
WITH m AS (SELECT coalesce((SELECT {_d.parse('mark', ('yyyy/M/d H:m:s', 'yyyy/M/d H:m'), do_trim=False)}
                            FROM job_marks WHERE job = 'scribe_records'),
                           TIMESTAMP '2026-12-17 00:00:00') AS cutoff)
SELECT s.src_path, s.record_no, substr({_d.trim('s.lot')}, 5, 5) AS serial
FROM {_ST} s, m
WHERE s.tt >= m.cutoff AND s.lot IS NOT NULL
  AND substr({_d.trim('s.lot')}, 5, 5) NOT IN (SELECT serial FROM lot_master)
"""
