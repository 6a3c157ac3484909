"""Process monitoring: particle alarm episodes and thickness control charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions import is_blank, keep_alnum, plain_number, to_half_width, trim_ws
from lotline.plans import duck as _d
from lotline.plans.particle import typed_readings
from lotline.functions.text import FULL_WIDTH, HALF_WIDTH
from lotline.sources.tables import Tables

ALARMS = [f"ch{n}_alarm_no" for n in range(1, 7)]
THK = [f"thk{n}" for n in range(1, 6)]
# Longest pause within one alarm episode.
PAUSE_SECONDS = 7200
# Control limits: standard deviations around the centre, and the factor for the
# range of five values.
SIGMAS, RANGE_FACTOR = 3, 2.114


def alarm_episodes(readings: DataFrame) -> DataFrame:
    """Start, end, alarm count and peak of every alarm episode per folder and point.

    Only alarm readings are shuffled; successive ones at most two hours apart
    belong together.
    """
    point = keep_alnum(to_half_width("pt_name"))
    alarm = F.lit(False)
    for c in ALARMS:
        alarm = alarm | (~is_blank(c) & (trim_ws(c) != "0"))
    alarms = (typed_readings(readings.filter(alarm).select("src_path", "src_row", "pt_name", "res_time", "ch1_data"))
              .filter(F.col("time").isNotNull())
              .select("src_path", "src_row", F.regexp_replace("src_path", "/[^/]*$", "").alias("folder"),
                      point.alias("point"), F.col("time"), "ch1_data")
              .filter(F.col("point") != "")
              .dropDuplicates(["src_path", "src_row"]))
    w = Window.partitionBy("folder", "point").orderBy("time")
    seconds = F.unix_timestamp(F.col("time").cast("timestamp"))
    pause = seconds - F.lag(seconds).over(w)
    cut = F.coalesce((pause > PAUSE_SECONDS).cast("int"), F.lit(1))
    return (alarms.withColumn("cut", cut).withColumn("episode", F.sum("cut").over(w))
            .groupBy("folder", "point", "episode")
            .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"),
                 F.count(F.lit(1)).alias("alarms"), F.max("ch1_data").alias("peak"))
            .drop("episode"))


def control_chart(rows: DataFrame) -> DataFrame:
    """Mean and spread of each bar against the limits of its tool and month.

    Limits are one aggregate per tool and month, joined back to the records.
    """
    values = [plain_number(c) for c in THK]
    mean = sum(values[1:], values[0]) / len(values)
    full = F.col("start_time").isNotNull() & ~is_blank("tool")
    records = (rows.filter(full).dropDuplicates(["src_path", "src_row"])
               .select("src_path", "src_row", trim_ws("tool").alias("tool"),
                       F.trunc("start_time", "month").alias("month"), "serial", "start_time",
                       mean.alias("mean"), (F.greatest(*values) - F.least(*values)).alias("spread"))
               .filter(F.col("mean").isNotNull()))
    sigma = F.stddev_samp("mean") * SIGMAS
    limits = records.groupBy("tool", "month").agg(
        F.avg("mean").alias("centre"), (F.avg("mean") - sigma).alias("lower"),
        (F.avg("mean") + sigma).alias("upper"), (F.avg("spread") * RANGE_FACTOR).alias("spread_limit"))

    def exceeds(a, b):  # by more than rounding
        return F.col(a) - F.col(b) > F.greatest(F.abs(a), F.abs(b)) * 1e-9

    out = exceeds("lower", "mean") | exceeds("mean", "upper")
    return records.join(limits, ["tool", "month"]).select(
        "src_path", "src_row", "tool", "month", "serial", "start_time", "mean", "spread", "centre", "lower", "upper",
        "spread_limit", F.coalesce(out, F.lit(False)).alias("mean_out"),
        exceeds("spread", "spread_limit").alias("spread_out"))


# ---- entry points ----------------------------------------------------------

def particle_alarm_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each sampling point was in particle alarm."""
    return alarm_episodes(Tables(spark, base_dir).particle_readings)


def thickness_control_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sputtered bars against their tool's monthly control limits."""
    return control_chart(Tables(spark, base_dir).sputter_rows)


# ---- reference SQL (DuckDB), stating the same results ------------------------

_ALARM = " OR ".join(f"(NOT {_d.blank(c)} AND {_d.trim(c)} <> '0')" for c in ALARMS)
PARTICLE_ALARM_EPISODES_SQL = f"""
WITH r AS (SELECT DISTINCT src_path, src_row, regexp_replace(src_path, '/[^/]*$', '') AS folder,
                  regexp_replace(translate(pt_name, '{FULL_WIDTH}', '{HALF_WIDTH.replace("'", "''")}'), '[^A-Za-z0-9]', '', 'g') AS point,
                  {_d.sheet_time('res_time')} AS time, ch1_data
           FROM particle_readings WHERE {_ALARM}),
a AS (SELECT *, lag(time) OVER (PARTITION BY folder, point ORDER BY time) AS before
      FROM r WHERE time IS NOT NULL AND point <> ''),
e AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR time - before > INTERVAL 2 HOUR)
                OVER (PARTITION BY folder, point ORDER BY time) AS episode FROM a)
SELECT folder, point, min(time) AS start_time, max(time) AS end_time, count(*) AS alarms, max(ch1_data) AS peak
FROM e GROUP BY folder, point, episode
"""

_VALUES = ", ".join(_d.plain(c) for c in THK)
THICKNESS_CONTROL_CHART_SQL = f"""
WITH v AS (SELECT DISTINCT src_path, src_row, {_d.trim('tool')} AS tool,
                  CAST(date_trunc('month', start_time) AS DATE) AS month, serial, start_time, [{_VALUES}] AS x
           FROM sputter_rows WHERE start_time IS NOT NULL AND NOT {_d.blank('tool')}),
r AS (SELECT * EXCLUDE x, list_avg(x) AS mean, list_max(x) - list_min(x) AS spread FROM v WHERE list_count(x) = 5),
l AS (SELECT tool, month, avg(mean) AS centre, avg(mean) - 3 * stddev_samp(mean) AS lower,
             avg(mean) + 3 * stddev_samp(mean) AS upper, 2.114 * avg(spread) AS spread_limit FROM r GROUP BY ALL)
SELECT src_path, src_row, tool, month, serial, start_time, mean, spread, centre, lower, upper, spread_limit,
       coalesce(lower - mean > 1e-9 * abs(mean) OR mean - upper > 1e-9 * abs(mean), false) AS mean_out,
       spread - spread_limit > 1e-9 * spread AS spread_out
FROM r JOIN l USING (tool, month)
"""
