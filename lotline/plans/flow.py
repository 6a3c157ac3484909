"""How bars flow through the process: waiting times between steps, and what failed bars have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions import trim_ws
from lotline.plans import duck as _d
from lotline.plans.serials import _SCRIBE_TIME, SERIAL_HISTORY_SQL, _ev, history, serial_events
from lotline.sources.tables import Tables


def cycle_times(hist: DataFrame, lots: DataFrame) -> DataFrame:
    """Hours from one process step of a serial to its next, summed up per part and pair of steps.

    Takes the first time of each serial at each operation. Serials without a lot form a part of their own.
    """
    route = Window.partitionBy("serial").orderBy("first_time", "operation")
    steps = hist.select("serial", F.col("operation").alias("from_operation"), "first_time",
                        F.lead("operation").over(route).alias("to_operation"), F.lead("first_time").over(route).alias("next_time"))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    hours = ((micros("next_time") - micros("first_time")) / 3_600_000_000).alias("hours")
    steps = steps.filter(F.col("to_operation").isNotNull()).select("serial", "from_operation", "to_operation", hours)
    return (steps.join(lots.select("serial", "part_number"), "serial", "left")
            .groupBy("part_number", "from_operation", "to_operation")
            .agg(F.count(F.lit(1)).alias("bars"), F.avg("hours").alias("mean_hours"), F.percentile("hours", F.lit(0.5)).alias("median_hours"),
                 F.percentile("hours", F.lit(0.9)).alias("p90_hours"), F.max("hours").alias("max_hours")))


def common_causes(events: DataFrame) -> DataFrame:
    """How often the bars of each epitaxy batch and tool failed the facet check, against all bars of that step.

    Takes ``serial_events`` with levels. A bar counts once per batch or tool, and fails if any check of it failed.
    """
    verdict = F.upper(trim_ws("text"))
    checked = events.filter(F.col("operation") == "facet").select("serial", verdict.alias("verdict"))
    bars = checked.filter(F.col("verdict").isin("PASS", "FAIL")).groupBy("serial").agg(F.max((F.col("verdict") == "FAIL").cast("int")).alias("fail"))
    levels = events.filter(F.col("operation") != "facet").select("serial", F.col("operation").alias("step"), trim_ws("text").alias("level"))
    made = levels.filter(F.col("level") != "").distinct().join(bars, "serial")
    counts = (F.count(F.lit(1)).alias("bars"), F.sum("fail").alias("failed"))
    steps = made.select("step", "serial", "fail").distinct().groupBy("step").agg(F.avg("fail").alias("step_rate"))
    rate = F.col("failed") / F.col("bars")
    return made.groupBy("step", "level").agg(*counts).join(steps, "step").select(
        "step", "level", "bars", "failed", rate.alias("fail_rate"), "step_rate", F.try_divide(rate, "step_rate").alias("lift"))


# ---- entry points ----------------------------------------------------------

def step_cycle_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waiting times between process steps per part, to find where bars wait."""
    t = Tables(spark, base_dir)
    return cycle_times(history(serial_events(t)), t.lot_master)


def failure_commonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches and tools that are over-represented among the bars that failed the facet check."""
    return common_causes(serial_events(Tables(spark, base_dir), levels=True))


# ---- reference SQL (DuckDB), stating the same results ------------------------

STEP_CYCLE_TIMES_SQL = f"""
WITH h AS ({SERIAL_HISTORY_SQL}),
s AS (SELECT serial, operation AS from_operation, lead(operation) OVER w AS to_operation,
             (epoch_us(lead(first_time) OVER w) - epoch_us(first_time)) / 3600000000.0 AS hours
      FROM h WINDOW w AS (PARTITION BY serial ORDER BY first_time, operation))
SELECT l.part_number, from_operation, to_operation, count(*) AS bars, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM s LEFT JOIN lot_master l ON s.serial = l.serial WHERE to_operation IS NOT NULL GROUP BY ALL
"""

_LEVELS = " UNION ALL ".join([
    _ev("sputter_rows", "sputter", "serial", "start_time", result="tool AS level"),
    _ev("afm_rows", "afm", "serial", "start_time", result="equipment AS level"),
    _ev("facet_rows", "facet", "serial", _d.sheet_time("meas_time"), result="verdict AS level"),
    _ev("scribe_rows", "scribe", "substr(lot, 5, 5)", _SCRIBE_TIME, "record_no", result="scriber AS level"),
    _ev("", "coating", f"regexp_replace({_d.trim('piece')}, '(?s){_d.WS}.*$', '')", "start_time", result="CAST(tool_no AS VARCHAR) AS level",
        src="(SELECT *, unnest(string_split(serials, '/')) AS piece FROM coating_rows)"),
    _ev("", "epitaxy", "split_part(slot, '(', 1)", _d.sheet_time("run_time"), result="batch AS level",
        src="(SELECT *, unnest([serial_a, serial_b, serial_c]) AS slot FROM epitaxy_rows)"),
])
FAILURE_COMMONALITY_SQL = f"""
WITH e AS (SELECT serial, operation, {_d.trim('level')} AS level FROM ({_LEVELS}) WHERE serial <> '' AND time IS NOT NULL),
b AS (SELECT serial, max(CAST(upper(level) = 'FAIL' AS INTEGER)) AS fail FROM e
      WHERE operation = 'facet' AND upper(level) IN ('PASS', 'FAIL') GROUP BY serial),
m AS (SELECT DISTINCT operation AS step, level, serial, fail FROM e JOIN b USING (serial) WHERE operation <> 'facet' AND level <> ''),
r AS (SELECT step, avg(fail) AS step_rate FROM (SELECT DISTINCT step, serial, fail FROM m) GROUP BY step)
SELECT step, level, count(*) AS bars, CAST(sum(fail) AS BIGINT) AS failed, avg(fail) AS fail_rate, any_value(step_rate) AS step_rate,
       avg(fail) / nullif(any_value(step_rate), 0) AS lift
FROM m JOIN r USING (step) GROUP BY step, level
"""
