"""Aggregations: bucketed downsampling, top-1 per key, summaries, marks.

Top-1 per group is written as ``min_by``/``max_by`` over an ordering struct.
That plans as a partial aggregate before the shuffle and a final one after
it, so a hot key (one sampling point holds a tenth of all readings) is
reduced on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import bucket_start


def _neg(c: Column) -> Column:
    return -c


def pick_one(df: DataFrame, keys, order, columns, name: str = "_pick") -> DataFrame:
    """One whole row per key: the smallest ``order`` struct wins.

    ``order`` is a list of Columns compared left to right (negate a numeric
    column to prefer larger values). Columns are kept as the winner's values.
    """
    keep = [c for c in columns if c not in keys]
    best = F.min_by(F.struct(*keep), F.struct(*order)).alias(name)
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in keep])


def _pick_in_buckets(df: DataFrame, keys, ts: str, minutes: int, columns, competes, order) -> DataFrame:
    """One row per key and bucket among the rows that compete.

    Rows that do not compete get a NULL ordering, which ``min_by`` skips, and
    groups left without a winner are dropped after the aggregate. Filtering
    them out first would be pushed below the projection that parses the time
    and make Spark parse it twice.
    """
    keep = [c for c in columns if c not in keys]
    best = F.min_by(F.struct(*keep), F.when(competes, F.struct(*order))).alias("_pick")
    cand = df.withColumn("bucket_start", bucket_start(ts, minutes))
    for k in keys:
        cand = cand.filter(F.col(k).isNotNull())
    return (cand.groupBy(*keys, "bucket_start").agg(best)
            .filter(F.col("_pick").isNotNull())
            .select(*keys, "bucket_start", *[F.col(f"_pick.{c}").alias(c) for c in keep]))


def bucket_peak(df: DataFrame, keys, ts: str, value: str, minutes: int = 120,
                columns=None, tie=("src_path", "src_row")) -> DataFrame:
    """The whole row with the largest ``value`` per key and epoch-aligned bucket.

    Ties go to the earliest time, then the smallest lineage; NULL keys, times
    and values do not compete. The row keeps its own time.
    """
    columns = list(columns or df.columns)
    competes = F.col(ts).isNotNull() & F.col(value).isNotNull()
    order = [_neg(F.col(value)), F.col(ts), *[F.col(t) for t in tie]]
    return _pick_in_buckets(df, keys, ts, minutes, columns, competes, order)


def bucket_first(df: DataFrame, keys, ts: str, minutes: int = 120, columns=None,
                 tie=("src_path", "src_row")) -> DataFrame:
    """The earliest row per key and epoch-aligned bucket; ties to the smallest lineage."""
    columns = list(columns or df.columns)
    order = [F.col(ts), *[F.col(t) for t in tie]]
    return _pick_in_buckets(df, keys, ts, minutes, columns, F.col(ts).isNotNull(), order)


def latest_per_key(df: DataFrame, keys, order=("src_path", "src_row"), columns=None,
                   count_as: str | None = None) -> DataFrame:
    """The last row per key by ``order`` (largest wins), as when later documents
    overwrite earlier ones of the same name. Optionally counts the candidates."""
    columns = list(columns or df.columns)
    keep = [c for c in columns if c not in keys]
    aggs = [F.max_by(F.struct(*keep), F.struct(*order)).alias("_last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_last.{c}").alias(c) for c in keep]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def high_water_mark(df: DataFrame, ts: str, by) -> DataFrame:
    """Latest processed time per group (NULL when all times are NULL) and row count."""
    return df.groupBy(*by).agg(F.max(ts).alias("mark"), F.count(F.lit(1)).alias("rows"))


def batch_summary(df: DataFrame, batch: str, ts: str, order: str, lot: str = "lot",
                  operator: str = "operator") -> DataFrame:
    """Per batch: first and last time, and lot and operator of the first record."""
    return (df.filter(F.col(ts).isNotNull())
            .groupBy(batch)
            .agg(F.min(ts).alias("start_time"), F.max(ts).alias("end_time"),
                 F.min_by(F.struct(F.col(lot).alias("lot"), F.col(operator).alias("operator")),
                          F.col(order)).alias("_first"),
                 F.count(F.lit(1)).alias("rows"))
            .select(batch, "start_time", "end_time", F.col("_first.lot").alias("first_lot"),
                    F.col("_first.operator").alias("first_operator"), "rows"))


def stage_counts(df: DataFrame, stage_col: str, stages) -> DataFrame:
    """Rows per stage, every listed stage present (zero counts included).

    A single global aggregate of conditional counts, then unpivoted.
    """
    aggs = [F.count_if(F.col(stage_col) == s).alias(f"n{i}") for i, s in enumerate(stages)]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(s).alias("stage"), F.col(f"n{i}").cast("long").alias("rows"))
               for i, s in enumerate(stages)]
    return row.select(F.inline(F.array(*structs)))


def first_failing(rules) -> Column:
    """The name of the first failing rule, in order, else 'kept'.

    ``rules`` is a list of (name, failed Column) pairs.
    """
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(True))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("kept"))


def stamp_latest(df: DataFrame, by, ts: str, out: str = "latest_time") -> DataFrame:
    """Give every row its group's latest time (a file's rows share one test time).

    A grouped maximum joined back on the group key, so no group is gathered
    into one task.
    """
    latest = df.groupBy(*by).agg(F.max(ts).alias(out))
    return df.join(latest, list(by), "left")
