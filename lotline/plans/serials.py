"""Cross-log serial tracing: history, coverage, lookups and the measure feed.

Every process log names the serials it touched, each in its own way (a
column, characters of a lot code, a slash-separated list, three slots). The
events below normalise them to (serial, operation, time, src_path, src_row)
so one plan answers questions over all logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import (
    SHEET_TIME_FORMATS,
    cut_at,
    first_token,
    is_blank,
    parse_time,
    plain_number,
    short_serial,
    trim_ws,
    with_time,
)
from lotline.operators.enrich import filter_ids, lookup_part
from lotline.operators.validate import failed_fields, reject_reason
from lotline.plans.sputter import AFM, THK
from lotline.sources.tables import Tables
from lotline.plans import duck as _d

SCRIBE_NUMBERS = ["needle_no", "scribe_length", "scribe_force", "unseparate", "peeling"]
EVENT_COLS = ["serial", "operation", "time", "src_path", "src_row"]


def _event(df: DataFrame, operation: str, serial, time, row="src_row", text=None, number=None) -> DataFrame:
    return df.select(trim_ws(serial).alias("serial"), F.lit(operation).alias("operation"),
                     time.alias("time"), F.col("src_path"), F.col(row).alias("src_row"),
                     F.lit(None).cast("string").alias("text") if text is None else F.col(text).alias("text"),
                     F.lit(None).cast("double").alias("number") if number is None else F.col(number).alias("number"))


def scribe_time(scribe: DataFrame, formats=SHEET_TIME_FORMATS, trim: bool = True) -> F.Column:
    """Test time of a scribe record: its date, a space and its time."""
    return parse_time(F.concat(F.col("date"), F.lit(" "), F.col("time")), formats, trim=trim)


def with_scribe_time(scribe: DataFrame, out: str, formats=SHEET_TIME_FORMATS, trim: bool = True) -> DataFrame:
    """Add the test time of each scribe record (its date, a space and its time)."""
    return with_time(scribe, out, F.concat(F.col("date"), F.lit(" "), F.col("time")), formats, trim)


def serial_events(t: Tables, levels: bool = False) -> DataFrame:
    """(serial, operation, time, src_path, src_row) of every log, with the record's
    result as ``text`` and ``number``; blank serials and missing or unparsable
    times are dropped. With ``levels``, ``text`` is what the bar was made or measured
    with instead: its epitaxy batch or its tool (the facet check keeps its verdict)."""
    of = lambda result, level: level if levels else result
    parts = [
        _event(t.sputter_rows, "sputter", F.col("serial"), F.col("start_time"), text=of("thk_avg", "tool")),
        _event(t.afm_rows, "afm", F.col("serial"), F.col("start_time"), text=of("verdict", "equipment")),
        _event(with_time(t.facet_rows, "ts", "meas_time"), "facet", F.col("serial"), F.col("ts"),
               text="verdict", number="result"),
        _event(with_scribe_time(t.scribe_rows, "ts"), "scribe", short_serial("lot"), F.col("ts"), "record_no",
               text=of("peeling", "scriber")),
    ]
    coating = t.coating_rows.select(
        "src_path", "src_row", "start_time", "reflectivity", F.col("tool_no").cast("string").alias("tool"),
        F.explode(F.split("serials", "/", -1)).alias("piece"))
    parts.append(_event(coating, "coating", first_token("piece"), F.col("start_time"), text=of(None, "tool"), number="reflectivity"))
    epi = with_time(t.epitaxy_rows, "run_ts", "run_time").select(
        "src_path", "src_row", "run_ts", "batch", F.explode(F.array("serial_a", "serial_b", "serial_c")).alias("slot"))
    parts.append(_event(epi, "epitaxy", cut_at("slot", "("), F.col("run_ts"), text="batch"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter((F.col("serial") != "") & F.col("time").isNotNull())


def history(events: DataFrame) -> DataFrame:
    """Per (serial, operation): distinct contributing records, first and last time.

    Events are first made distinct per source row (a list may name a serial
    twice), then aggregated with a map-side partial aggregate, so a hot serial
    never gathers in one task.
    """
    return (events.select(*EVENT_COLS).distinct()
            .groupBy("serial", "operation")
            .agg(F.count(F.lit(1)).alias("records"), F.min("time").alias("first_time"),
                 F.max("time").alias("last_time")))


# Columns of a serial's card per process step: the step's time, then its results.
CARD_COLUMNS = {
    "epitaxy": {"epitaxy_time": "time", "batch": "text"},
    "sputter": {"sputter_time": "time", "thk_avg": "text"},
    "afm": {"afm_time": "time", "afm_verdict": "text"},
    "coating": {"coating_time": "time", "reflectivity": "number"},
    "facet": {"facet_time": "time", "facet_result": "number", "facet_verdict": "text"},
    "scribe": {"scribe_time": "time", "peeling": "text"},
}


def history_cards(events: DataFrame, lots: DataFrame) -> DataFrame:
    """One card per known serial: part, lot and the latest record of every step.

    The latest record has the largest time, then file, then row; its missing
    results stay missing. All steps come from one aggregate, combined before the
    shuffle, so a serial that recurs everywhere costs one row per task.
    """
    record = F.struct("time", "src_path", "src_row", "text", "number")
    last = [F.max(F.when(F.col("operation") == step, record)).alias(step) for step in CARD_COLUMNS]
    steps = sum((F.col(step).isNotNull().cast("int") for step in CARD_COLUMNS), F.lit(0))
    values = [F.col(f"{step}.{field}").alias(name) for step, fields in CARD_COLUMNS.items() for name, field in fields.items()]
    return (events.groupBy("serial").agg(*last).join(lots.select("serial", "part_number", "lot9"), "serial")
            .select("serial", "part_number", "lot9", steps.alias("steps_done"), *values))


def coverage(hist: DataFrame, lots: DataFrame) -> DataFrame:
    """Distinct serials and records per (part number, operation); unknown
    serials form the NULL part group."""
    return (lookup_part(hist, lots)
            .groupBy("part_number", "operation")
            .agg(F.count(F.lit(1)).alias("serials"), F.sum("records").cast("long").alias("records")))


# log2 of the HLL sketch size: 2^14 buckets (about 0.8% relative standard
# error), and exact counting for small days while the sketch is sparse.
HLL_LG_K = 14


def daily_serial_sketches(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """A mergeable distinct-count sketch per (operation, day).

    Sketches roll up with ``hll_union_agg`` to any coarser grain, so dashboards
    over the full history never recount raw events.
    """
    return (events.withColumn("day", F.to_date("time"))
            .groupBy("operation", "day")
            .agg(F.hll_sketch_agg("serial", lg_k).alias("sketch")))


def rollup_serials(sketches: DataFrame, grain: str = "month") -> DataFrame:
    """Estimated distinct serials per operation and coarser period (week,
    month, year), merged from the daily sketches without touching events."""
    period = F.date_trunc(grain, F.col("day")).cast("date").alias("period")
    return (sketches.groupBy("operation", period)
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("operation", "period", F.hll_sketch_estimate("sketch").cast("double").alias("approx_serials")))


def approx_daily_serials(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct serials per (operation, day)."""
    return daily_serial_sketches(events, lg_k).select(
        "operation", "day", F.hll_sketch_estimate("sketch").cast("double").alias("approx_serials"))


def log_serials(t: Tables) -> DataFrame:
    """Trimmed, non-blank serials of the sputter, AFM and facet logs, tagged by log."""
    frames = [t.sputter_rows.select(F.lit("sputter").alias("log"), "serial"),
              t.afm_rows.select(F.lit("afm").alias("log"), "serial"),
              t.facet_rows.select(F.lit("facet").alias("log"), "serial")]
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return out.filter(~is_blank("serial")).withColumn("serial", trim_ws("serial"))


def unmatched(serials: DataFrame, lots: DataFrame) -> DataFrame:
    """Serials unknown to the lot master with how many rows carry them.

    Counting first shrinks the anti-join input to one row per serial.
    """
    counts = serials.groupBy("serial").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(lots.select("serial"), "serial", "left_anti")


def measure_feed(t: Tables) -> DataFrame:
    """Typed measures of the sputter, AFM and facet logs as one long feed.

    Rows are made distinct and joined to the lot master *before* unpivoting, so
    the join sees one row per source row rather than one per measure.
    """
    def wide(df, source, time, names, value):
        measures = F.array(*[F.struct(F.lit(n).alias("name"), value(n).alias("value")) for n in names])
        return (df.filter(~is_blank("serial"))
                .select(F.lit(source).alias("source"), "src_path", "src_row",
                        trim_ws("serial").alias("serial"), time.alias("test_time"),
                        measures.alias("measures"))
                .filter(F.col("test_time").isNotNull()))

    rows = (wide(t.sputter_rows, "sputter", F.col("start_time"), THK, plain_number)
            .unionByName(wide(t.afm_rows, "afm", F.col("start_time"), AFM, plain_number))
            .unionByName(wide(with_time(t.facet_rows, "ts", "meas_time"), "facet", F.col("ts"),
                              ["result"], F.col))
            .distinct())
    return (lookup_part(rows, t.lot_master)
            .select("source", "src_path", "src_row", "serial", "part_number", "test_time",
                    F.inline("measures"))
            .filter(F.col("value").isNotNull())
            .select("source", "src_path", "src_row", "name", "serial", "part_number",
                    "test_time", "value"))


def rejects(t: Tables) -> DataFrame:
    """Every record that failed its numeric checks, with stage and fields."""
    def failing(df, stage, cols, row="src_row"):
        return (df.withColumn("failed", failed_fields(cols))
                .filter(F.size("failed") > 0)
                .select(*reject_reason(stage, row)))

    out = (failing(t.sputter_rows, "sputter", THK)
           .unionByName(failing(t.afm_rows, "afm", AFM))
           .unionByName(failing(t.scribe_rows, "scribe", SCRIBE_NUMBERS, "record_no")))
    return out.distinct()


# ---- entry points ----------------------------------------------------------

def serial_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each serial's records and first/last time per operation."""
    return history(serial_events(Tables(spark, base_dir)))


def lot_history_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part, lot and latest result of every process step of each known serial."""
    t = Tables(spark, base_dir)
    return history_cards(serial_events(t), t.lot_master)


def part_operation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct serials and records per part number and operation."""
    t = Tables(spark, base_dir)
    return coverage(history(serial_events(t)), t.lot_master)


def approx_distinct_serials_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated daily distinct serials per operation."""
    return approx_daily_serials(serial_events(Tables(spark, base_dir)))


def distinct_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct serials of the logs and how many logs carry each."""
    return (log_serials(Tables(spark, base_dir))
            .groupBy("serial").agg(F.count_distinct("log").cast("int").alias("sources")))


def unmatched_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serials used in the logs that the lot master does not know."""
    t = Tables(spark, base_dir)
    return unmatched(log_serials(t), t.lot_master)


def unified_measurement_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """All typed measures in one long feed."""
    return measure_feed(Tables(spark, base_dir))


def reject_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that failed their numeric checks."""
    return rejects(Tables(spark, base_dir))


def filter_serial_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lot master entries with wanted serial prefixes, placeholder part dropped."""
    return filter_ids(Tables(spark, base_dir).lot_master, prefixes=("A", "B", "C"))


# ---- reference SQL (DuckDB), stating the same results ------------------------

def _ev(table: str, op: str, serial: str, time: str, row: str = "src_row", src: str | None = None,
        result: str = "") -> str:
    return (f"SELECT {_d.trim(serial)} AS serial, '{op}' AS operation, {time} AS time, src_path, "
            f"{row} AS src_row{result and ', ' + result} FROM {src or table}")


_SCRIBE_TIME = _d.parse("date || ' ' || time", _d.SHEET)
_EVENTS = " UNION ALL ".join([
    _ev("sputter_rows", "sputter", "serial", "start_time"),
    _ev("afm_rows", "afm", "serial", "start_time"),
    _ev("facet_rows", "facet", "serial", _d.sheet_time("meas_time")),
    _ev("scribe_rows", "scribe", "substr(lot, 5, 5)", _SCRIBE_TIME, "record_no"),
    _ev("", "coating", f"regexp_replace({_d.trim('piece')}, '(?s){_d.WS}.*$', '')", "start_time",
        src="(SELECT src_path, src_row, start_time, unnest(string_split(serials, '/')) AS piece FROM coating_rows)"),
    _ev("", "epitaxy", "split_part(slot, '(', 1)", "run_ts",
        src=(f"(SELECT src_path, src_row, {_d.sheet_time('run_time')} AS run_ts, "
             "unnest([serial_a, serial_b, serial_c]) AS slot FROM epitaxy_rows)")),
])

SERIAL_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({_EVENTS}) WHERE serial <> '' AND time IS NOT NULL)
SELECT serial, operation, count(*) AS records, min(time) AS first_time, max(time) AS last_time
FROM e GROUP BY serial, operation
"""

_RESULTS = " UNION ALL BY NAME ".join([
    _ev("sputter_rows", "sputter", "serial", "start_time", result="thk_avg"),
    _ev("afm_rows", "afm", "serial", "start_time", result="verdict AS afm_verdict"),
    _ev("facet_rows", "facet", "serial", _d.sheet_time("meas_time"),
        result="result AS facet_result, verdict AS facet_verdict"),
    _ev("scribe_rows", "scribe", "substr(lot, 5, 5)", _SCRIBE_TIME, "record_no", result="peeling"),
    _ev("", "coating", f"regexp_replace({_d.trim('piece')}, '(?s){_d.WS}.*$', '')", "start_time", result="reflectivity",
        src="(SELECT *, unnest(string_split(serials, '/')) AS piece FROM coating_rows)"),
    _ev("", "epitaxy", "split_part(slot, '(', 1)", _d.sheet_time("run_time"), result="batch",
        src="(SELECT *, unnest([serial_a, serial_b, serial_c]) AS slot FROM epitaxy_rows)"),
])
_CARD = ", ".join(f"max({column}) FILTER (WHERE operation = '{step}') AS {name}"
                  for step, fields in CARD_COLUMNS.items()
                  for name, field in fields.items() for column in ["time" if field == "time" else name])
LOT_HISTORY_CARDS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({_RESULTS}) WHERE serial <> '' AND time IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY serial, operation ORDER BY time DESC, src_path DESC, src_row DESC) AS rn FROM e)
SELECT serial, part_number, lot9, count(*) AS steps_done, {_CARD}
FROM r JOIN lot_master USING (serial) WHERE rn = 1 GROUP BY serial, part_number, lot9
"""

PART_OPERATION_COVERAGE_SQL = f"""
WITH h AS ({SERIAL_HISTORY_SQL})
SELECT l.part_number, h.operation, count(*) AS serials, sum(h.records) AS records
FROM h LEFT JOIN lot_master l ON h.serial = l.serial GROUP BY l.part_number, h.operation
"""

_LOG_SERIALS = " UNION ALL ".join(
    f"SELECT '{n}' AS log, {_d.trim('serial')} AS serial FROM {t} WHERE NOT {_d.blank('serial')}"
    for n, t in (("sputter", "sputter_rows"), ("afm", "afm_rows"), ("facet", "facet_rows")))

DISTINCT_SERIALS_SQL = f"""
SELECT serial, CAST(count(DISTINCT log) AS INTEGER) AS sources FROM ({_LOG_SERIALS}) GROUP BY serial
"""

UNMATCHED_SERIALS_SQL = f"""
SELECT serial, count(*) AS rows FROM ({_LOG_SERIALS})
WHERE serial NOT IN (SELECT serial FROM lot_master) GROUP BY serial
"""

FILTER_SERIAL_PREFIXES_SQL = f"""
SELECT serial, part_number, lot9 FROM lot_master
WHERE (serial LIKE 'A%' OR serial LIKE 'B%' OR serial LIKE 'C%')
  AND (part_number IS NULL OR {_d.trim('part_number')} <> 'NA-PART')
"""


def _ledger(table: str, stage: str, cols, row: str = "src_row") -> str:
    names = "list_filter([" + ", ".join(f"CASE WHEN {_d.failed(c)} THEN '{c}' END" for c in cols) + \
            "], lambda x: x IS NOT NULL)"
    return (f"SELECT '{stage}' AS stage, src_path, {row} AS src_row, "
            f"'not a number: ' || array_to_string({names}, ',') AS reason FROM {table} "
            f"WHERE {' OR '.join(_d.failed(c) for c in cols)}")


REJECT_LEDGER_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join([
    _ledger("sputter_rows", "sputter", THK), _ledger("afm_rows", "afm", AFM),
    _ledger("scribe_rows", "scribe", SCRIBE_NUMBERS, "record_no")]) + ")"


def _feed(table: str, source: str, time: str, cols, typed: bool = True) -> str:
    items = ", ".join(f"{{'name': '{c}', 'value': {_d.plain(c) if typed else c}}}" for c in cols)
    return (f"SELECT '{source}' AS source, src_path, src_row, {_d.trim('serial')} AS serial, "
            f"{time} AS test_time, unnest([{items}]) AS m FROM {table} WHERE NOT {_d.blank('serial')}")


UNIFIED_MEASUREMENT_FEED_SQL = f"""
WITH f AS (
  {_feed('sputter_rows', 'sputter', 'start_time', THK)}
  UNION ALL {_feed('afm_rows', 'afm', 'start_time', AFM)}
  UNION ALL {_feed('facet_rows', 'facet', _d.sheet_time('meas_time'), ['result'], typed=False)}),
d AS (SELECT DISTINCT source, src_path, src_row, serial, test_time, m.name AS name, m.value AS value
      FROM f WHERE test_time IS NOT NULL AND m.value IS NOT NULL)
SELECT d.source, d.src_path, d.src_row, d.name, d.serial, l.part_number, d.test_time, d.value
FROM d LEFT JOIN lot_master l ON d.serial = l.serial
"""

# Exact distinct serials per operation and day, the figure the sketch estimates.
EXACT_DAILY_SERIALS_SQL = f"""
SELECT operation, CAST(time AS DATE) AS day, CAST(count(DISTINCT serial) AS DOUBLE) AS serials
FROM ({_EVENTS}) WHERE serial <> '' AND time IS NOT NULL GROUP BY 1, 2
"""
