"""Typing and validation of text measures, with rejected rows kept apart."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import (
    is_blank,
    number_failed,
    plain_number,
    to_datetime,
    ts_lit,
)


def failed_fields(cols) -> F.Column:
    """Names of the fields whose text is not a plain number, in column order."""
    return F.array_compact(F.array(*[F.when(number_failed(c), F.lit(c)) for c in cols]))


def cast_fields(df: DataFrame, cols, keep_text: bool = False) -> DataFrame:
    """Type text measures as double and mark each row kept or rejected.

    Adds ``failed`` (failing field names) and ``ok``; each value is NULL when
    blank or failed. Nothing is dropped here: split with :func:`split_rejects`.
    """
    out = df.withColumn("failed", failed_fields(cols)).withColumn("ok", F.size("failed") == 0)
    typed = {c: plain_number(c) for c in cols}
    if keep_text:
        typed = {f"{c}_value": v for c, v in typed.items()}
    return out.withColumns(typed)


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) halves of a frame typed by :func:`cast_fields`."""
    return df.filter("ok"), df.filter(~F.col("ok"))


def reject_reason(stage: str, row_col: str = "src_row") -> list:
    """Columns of the reject ledger for rows typed by :func:`cast_fields`."""
    return [F.lit(stage).alias("stage"), F.col("src_path"), F.col(row_col).alias("src_row"),
            F.concat(F.lit("not a number: "), F.array_join("failed", ",")).alias("reason")]


def require_values(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows with a NULL in the given columns (all columns by default)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def coerce_numeric(df: DataFrame, cols, on_bad: str = "drop") -> DataFrame:
    """Plain-number text to double; blank or text becomes NULL.

    ``on_bad='drop'`` drops rows with any such NULL, ``'keep'`` keeps the NULL,
    and ``'zero'`` fills 0.
    """
    out = df.withColumns({c: plain_number(c) for c in cols})
    if on_bad == "drop":
        return out.dropna(subset=list(cols))
    if on_bad == "zero":
        return out.fillna(0.0, subset=list(cols))
    return out


def retain_recent(df: DataFrame, ts: str, as_of, days: int = 0, months: int = 0,
                  grain: str = "instant") -> DataFrame:
    """Keep rows whose time reaches ``as_of`` minus the span; no upper bound.

    Grain ``instant`` compares times, ``date`` calendar dates, ``month``
    calendar months. NULL times never pass. The cutoff is a literal, so the
    filter is pushed into the scan where the column is stored typed.
    """
    return df.filter(recent_condition(ts, as_of, days, months, grain))


def recent_condition(ts: str, as_of, days: int = 0, months: int = 0,
                     grain: str = "instant") -> F.Column:
    """The predicate of :func:`retain_recent`."""
    t = F.col(ts) if isinstance(ts, str) else ts
    ref = ts_lit(as_of)
    if grain == "instant":
        return t >= ts_lit(cutoff_time(as_of, days, months))
    if grain == "date":
        return F.to_date(t) >= F.date_sub(F.to_date(ref), days)
    if grain == "month":
        return F.trunc(F.to_date(t), "month") >= F.add_months(F.trunc(F.to_date(ref), "month"), -months)
    raise ValueError(f"unknown grain {grain!r}")


def cutoff_time(as_of, days: int = 0, months: int = 0) -> dt.datetime:
    """``as_of`` minus a span of days and calendar months (day clipped to month end)."""
    ref = to_datetime(as_of) - dt.timedelta(days=days)
    if months:
        total = ref.year * 12 + ref.month - 1 - months
        year, month = divmod(total, 12)
        last = calendar.monthrange(year, month + 1)[1]
        ref = ref.replace(year=year, month=month + 1, day=min(ref.day, last))
    return ref


def retain_all_recent(df: DataFrame, ts_cols, cutoff) -> DataFrame:
    """Every listed time must reach the cutoff (a NULL fails).

    Plain comparisons (a NULL drops the row in a filter anyway), so each one
    is pushed into the scan.
    """
    cond = None
    for c in ts_cols:
        x = F.col(c) >= cutoff
        cond = x if cond is None else cond & x
    return df.filter(cond)


def same_day(df: DataFrame, ts: str, as_of) -> DataFrame:
    """Keep readings of the run date only (a half-open day range)."""
    start = ts_lit(as_of).cast("date").cast("timestamp_ntz")
    return df.filter((F.col(ts) >= start) & (F.col(ts) < start + F.make_dt_interval(F.lit(1))))


def non_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose value is NULL or only white space."""
    return df.filter(~is_blank(col))

