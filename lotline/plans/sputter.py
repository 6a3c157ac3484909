"""Sputter bar-thickness and AFM profile jobs.

Both logs are hand-kept sheets read from a fixed row. Each record becomes one
result document, enriched with part number and nine-character lot. A record
edited after publication overwrites its document, so the last record per
document key wins and reruns converge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import (
    ISO_SECONDS,
    document_name,
    excel_day,
    is_blank,
    parse_time,
    plain_number,
    to_datetime,
    trim_ws,
)
from lotline.operators.aggregate import high_water_mark, latest_per_key
from lotline.operators.counting import UNCOUNTED, Uncounted
from lotline.operators.enrich import enrich_lots
from lotline.operators.reshape import to_measurements
from lotline.operators.validate import cast_fields, cutoff_time, retain_all_recent
from lotline.sources.tables import Tables, single_value
from lotline.plans import duck as _d

THK = ["thk1", "thk2", "thk3", "thk4", "thk5", "thk_avg"]
AFM = [f"{s}_{n}" for s in ("ah", "da", "dh") for n in ("l1", "l2", "r1", "r2")]
AS_OF = "2027-01-01 00:00:00"


def saved_mark(marks: DataFrame, job: str, formats=ISO_SECONDS):
    """The saved progress mark of a job as a datetime, or None when it is
    missing, empty or unparsable. ``job`` is unique in the marks table."""
    return single_value(marks.filter(F.col("job") == job)
                        .select(parse_time("mark", formats, trim=False).alias("m")), "m")


def start_mark(marks: DataFrame | None, job: str, as_of, default_days: int, formats=ISO_SECONDS):
    """The saved mark, else ``as_of`` minus the default look-back."""
    mark = saved_mark(marks, job, formats) if marks is not None else None
    return mark if mark is not None else cutoff_time(as_of, default_days)


def typed_sputter(sputter: DataFrame) -> DataFrame:
    """Sputter rows with the thickness texts typed and validity marked."""
    return cast_fields(sputter, THK)


def keyed_serial(df: DataFrame) -> DataFrame:
    """Rows with a non-blank serial, trimmed (case kept)."""
    return df.filter(~is_blank("serial")).withColumn("serial", trim_ws("serial"))


def bar_thickness(sputter: DataFrame, lots: DataFrame, mark, watch: Uncounted = UNCOUNTED) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) of the bar-thickness job since ``mark`` (inclusive;
    None publishes every row).

    Rows need a non-blank serial known to the lot master with a part number;
    a thickness that is not a plain number rejects the row. One document per
    (serial, start_time): the last row by (src_path, src_row) wins.
    """
    sputter = watch(sputter, "read")
    if mark is not None:
        sputter = sputter.filter(F.col("start_time") >= F.lit(to_datetime(mark)).cast("timestamp_ntz"))
    else:
        sputter = sputter.filter(F.col("start_time").isNotNull())
    recent = watch(keyed_serial(watch(sputter, "before_mark")), "blank_serial")
    typed = typed_sputter(watch(enrich_lots(recent, lots), "unmatched_lot"))
    kept = watch(typed.filter("ok"), "rejected")
    rejects = typed.filter(~F.col("ok"))
    cols = ["serial", "start_time", "part_number", "lot9", "operator",
            "site1", "site2", "site3", "site4", "site5", *THK, "src_path", "src_row"]
    docs = watch(latest_per_key(kept.select(*cols), ["serial", "start_time"], columns=cols), "replaced")
    out = docs.select(
        "serial", "start_time", "part_number", "lot9", trim_ws("operator").alias("operator"),
        "site1", "site2", "site3", "site4", "site5", *THK,
        excel_day("start_time").alias("excel_day"),
        (F.col("src_row") - 1).alias("sort_number"), "src_path", "src_row")
    return out, rejects


def afm_profile(afm: DataFrame, lots: DataFrame, cutoff, watch: Uncounted = UNCOUNTED) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) of the AFM job: process and measurement times must
    both reach the cutoff; part number and lot must both be known."""
    c = F.lit(to_datetime(cutoff)).cast("timestamp_ntz")
    recent = watch(retain_all_recent(watch(afm, "read"), ["start_time", "measured_time"], c), "before_mark")
    known = enrich_lots(watch(keyed_serial(recent), "blank_serial"), lots, require_lot9=True)
    typed = cast_fields(watch(known, "unmatched_lot"), AFM)
    kept = watch(typed.filter("ok"), "rejected")
    rejects = typed.filter(~F.col("ok"))
    cols = ["serial", "start_time", "measured_time", "part_number", "lot9", "operator",
            "equipment", "verdict", *AFM, "src_path", "src_row"]
    docs = watch(latest_per_key(kept.select(*cols), ["serial", "start_time"], columns=cols), "replaced")
    out = docs.select(
        "serial", "start_time", "measured_time", "part_number", "lot9",
        trim_ws("operator").alias("operator"), trim_ws("equipment").alias("equipment"),
        "verdict", *AFM, excel_day("start_time").alias("excel_day"),
        (F.col("src_row") - 1).alias("sort_number"), "src_path", "src_row")
    return out, rejects


def document_candidates(sputter: DataFrame) -> DataFrame:
    """Rows that would publish a document: non-blank serial and a start time."""
    return keyed_serial(sputter.filter(F.col("start_time").isNotNull()))


def last_per_document(sputter: DataFrame) -> DataFrame:
    """The row that wins each (serial, start_time) document, and how many competed."""
    cand = document_candidates(sputter).select("serial", "start_time", "src_path", "src_row")
    return latest_per_key(cand, ["serial", "start_time"], columns=cand.columns,
                          count_as="candidates")


def merge_documents(target: DataFrame, incoming: DataFrame, keys) -> DataFrame:
    """Upsert: incoming keys insert or replace target rows; other target rows stay."""
    kept = target.join(incoming.select(*keys), list(keys), "left_anti")
    return incoming.unionByName(kept)


def document_winners(sputter: DataFrame) -> DataFrame:
    """The keyed document table: the winning row per (serial, start_time) with
    its average thickness typed (NULL unless plain decimal text)."""
    cand = document_candidates(sputter).select("serial", "start_time", "src_path", "src_row",
                                               plain_number("thk_avg").alias("thk_avg"))
    return latest_per_key(cand, ["serial", "start_time"], columns=cand.columns)


def measurement_rows(afm: DataFrame) -> DataFrame:
    """Wide AFM measures as long (step, name, value) rows."""
    return to_measurements(afm, AFM, ["src_path", "src_row", "serial"], value_fn=plain_number)


def names_for_documents(sputter: DataFrame, lots: DataFrame, site: str = "100",
                        family: str = "LD FAB", operation: str = "BAR_THICKNESS") -> DataFrame:
    """Deterministic file names of the bar-thickness documents."""
    rows = enrich_lots(sputter.filter(F.col("start_time").isNotNull())
                       .withColumn("serial", trim_ws("serial")), lots, keep=("part_number",))
    named = rows.select("serial", "start_time",
                        document_name(site, family, operation, F.col("part_number"),
                                      F.col("serial"), F.col("start_time")).alias("name"))
    return named.distinct()


# ---- entry points ----------------------------------------------------------

def cast_with_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed thickness measures with kept/rejected marks and failing fields."""
    t = typed_sputter(Tables(spark, base_dir).sputter_rows)
    return t.select("src_path", "src_row", "ok", "failed", *THK)


def enrich_with_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sputter rows with part number and lot attached by serial."""
    t = Tables(spark, base_dir)
    rows = t.sputter_rows.select("src_path", "src_row", trim_ws("serial").alias("serial"))
    return enrich_lots(rows, t.lot_master).select("src_path", "src_row", "serial", "part_number", "lot9")


def bar_thickness_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar-thickness documents since the saved mark (default look-back 30 days)."""
    t = Tables(spark, base_dir)
    mark = start_mark(t.job_marks, "bar_thickness", AS_OF, 30)
    docs, _ = bar_thickness(t.sputter_rows, t.lot_master, mark)
    return docs.drop("src_row")


def afm_profile_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """AFM documents whose times pass the mark (default look-back 10 days)."""
    t = Tables(spark, base_dir)
    cutoff = start_mark(t.job_marks, "afm_profile", AS_OF, 10)
    docs, _ = afm_profile(t.afm_rows, t.lot_master, cutoff)
    return docs.drop("src_row")


def long_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """AFM measures in long form."""
    return measurement_rows(Tables(spark, base_dir).afm_rows)


def latest_per_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winning row per document key of the sputter log."""
    return last_per_document(Tables(spark, base_dir).sputter_rows)


def document_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safe, deterministic document file names."""
    t = Tables(spark, base_dir)
    return names_for_documents(t.sputter_rows, t.lot_master)


def high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest processed start time per source file of the sputter and AFM logs."""
    t = Tables(spark, base_dir)
    both = (t.sputter_rows.select(F.lit("sputter").alias("source"), "src_path", "start_time")
            .unionByName(t.afm_rows.select(F.lit("afm").alias("source"), "src_path", "start_time")))
    return high_water_mark(both, "start_time", ["source", "src_path"])


# ---- reference SQL (DuckDB), stating the same results ------------------------

def _mark_sql(job: str, default: str, formats=_d.ISO) -> str:
    return (f"coalesce((SELECT {_d.parse('mark', formats, do_trim=False)} FROM job_marks WHERE job = '{job}'), "
            f"TIMESTAMP {default})")


def _fails(cols) -> str:
    return " OR ".join(_d.failed(c) for c in cols)


CAST_WITH_REJECTS_SQL = f"""
SELECT src_path, src_row,
       NOT ({_fails(THK)}) AS ok,
       list_filter([{", ".join(f"CASE WHEN {_d.failed(c)} THEN '{c}' END" for c in THK)}], lambda x: x IS NOT NULL) AS failed,
       {", ".join(f"{_d.plain(c)} AS {c}" for c in THK)}
FROM sputter_rows
"""

ENRICH_WITH_LOTS_SQL = f"""
SELECT s.src_path, s.src_row, {_d.trim('s.serial')} AS serial, l.part_number, l.lot9
FROM sputter_rows s JOIN lot_master l ON {_d.trim('s.serial')} = l.serial
WHERE l.part_number IS NOT NULL
"""

def bar_thickness_sql(since: str) -> str:
    """The bar-thickness documents from the time that the SQL expression ``since`` gives."""
    return f"""
WITH c AS (
  SELECT s.*, {_d.trim('s.serial')} AS key_serial, l.part_number, l.lot9
  FROM sputter_rows s JOIN lot_master l ON {_d.trim('s.serial')} = l.serial
  WHERE s.start_time >= {since}
    AND NOT {_d.blank('s.serial')} AND l.part_number IS NOT NULL AND NOT ({_fails(THK)})),
r AS (SELECT *, row_number() OVER (PARTITION BY key_serial, start_time
                                   ORDER BY src_path DESC, src_row DESC) AS rn FROM c)
SELECT key_serial AS serial, start_time, part_number, lot9, {_d.trim('operator')} AS operator,
       site1, site2, site3, site4, site5, {", ".join(f"{_d.plain(c)} AS {c}" for c in THK)},
       {_d.excel_day('start_time')} AS excel_day, src_row - 1 AS sort_number, src_path
FROM r WHERE rn = 1
"""


BAR_THICKNESS_DOCUMENTS_SQL = bar_thickness_sql(_mark_sql("bar_thickness", "'2026-12-02 00:00:00'"))


def afm_profile_sql(since: str) -> str:
    """The AFM documents whose times both reach what the SQL expression ``since`` gives."""
    return f"""
WITH m AS (SELECT {since} AS cutoff),
c AS (
  SELECT a.*, {_d.trim('a.serial')} AS key_serial, l.part_number, l.lot9
  FROM afm_rows a JOIN lot_master l ON {_d.trim('a.serial')} = l.serial, m
  WHERE a.start_time >= m.cutoff AND a.measured_time >= m.cutoff
    AND NOT {_d.blank('a.serial')} AND l.part_number IS NOT NULL AND l.lot9 IS NOT NULL
    AND NOT ({_fails(AFM)})),
r AS (SELECT *, row_number() OVER (PARTITION BY key_serial, start_time
                                   ORDER BY src_path DESC, src_row DESC) AS rn FROM c)
SELECT key_serial AS serial, start_time, measured_time, part_number, lot9, {_d.trim('operator')} AS operator,
       {_d.trim('equipment')} AS equipment, verdict, {", ".join(f"{_d.plain(c)} AS {c}" for c in AFM)},
       {_d.excel_day('start_time')} AS excel_day, src_row - 1 AS sort_number, src_path
FROM r WHERE rn = 1
"""


AFM_PROFILE_DOCUMENTS_SQL = afm_profile_sql(_mark_sql("afm_profile", "'2026-12-22 00:00:00'"))

LATEST_PER_DOCUMENT_SQL = f"""
WITH c AS (SELECT {_d.trim('serial')} AS serial, start_time, src_path, src_row FROM sputter_rows
           WHERE NOT {_d.blank('serial')} AND start_time IS NOT NULL)
SELECT serial, start_time, arg_max(src_path, (src_path, src_row)) AS src_path,
       arg_max(src_row, (src_path, src_row)) AS src_row, count(*) AS candidates
FROM c GROUP BY serial, start_time
"""

_SAFE_PART = ("(CASE WHEN regexp_full_match(regexp_replace(l.part_number, '[\\\\\\\\/:*?\"<>|]', '_', 'g'), '_*') "
              "THEN 'UNKNOWN' ELSE regexp_replace(l.part_number, '[\\\\\\\\/:*?\"<>|]', '_', 'g') END)")
DOCUMENT_NAMES_SQL = f"""
SELECT DISTINCT {_d.trim('s.serial')} AS serial, s.start_time,
  'Site=100,ProductFamily=LD FAB,Operation=BAR_THICKNESS,PartNumber=' || {_SAFE_PART}
  || ',SerialNumber=' || (CASE WHEN regexp_full_match(regexp_replace({_d.trim('s.serial')}, '[\\\\\\\\/:*?"<>|]', '_', 'g'), '_*')
                           THEN 'UNKNOWN' ELSE regexp_replace({_d.trim('s.serial')}, '[\\\\\\\\/:*?"<>|]', '_', 'g') END)
  || ',Testdate=' || strftime(s.start_time, '%Y-%m-%dT%H.%M.%S') || '.xml' AS name
FROM sputter_rows s JOIN lot_master l ON {_d.trim('s.serial')} = l.serial
WHERE s.start_time IS NOT NULL AND l.part_number IS NOT NULL
"""

HIGH_WATER_MARKS_SQL = """
SELECT source, src_path, max(start_time) AS mark, count(*) AS rows FROM (
  SELECT 'sputter' AS source, src_path, start_time FROM sputter_rows
  UNION ALL SELECT 'afm', src_path, start_time FROM afm_rows) GROUP BY source, src_path
"""

LONG_MEASUREMENTS_SQL = f"""
SELECT src_path, src_row, serial, m.step, m.name, m.value FROM (
  SELECT src_path, src_row, serial, unnest([{", ".join(
      f"{{'step': '{c.split('_')[0].upper()}', 'name': '{c.split('_')[1].upper()}', 'value': {_d.plain(c)}}}"
      for c in AFM)}]) AS m FROM afm_rows)
"""
