"""Time parsing and formatting expressions.

Hand-kept sheets and exports write times in several shapes. Parsing is done
with an explicit, ordered list of patterns (no guessing): each pattern is
turned into an anchored regular expression that checks the shape, and the
captured fields are assembled with ``try_make_timestamp_ntz`` so an impossible
date or time (month 13, hour 25, 30 February) gives NULL.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions._util import as_col
from lotline.functions.text import trim_ws

# Shapes used by the particle exports, run sheets and facet logs.
SHEET_TIME_FORMATS = ("yyyy/M/d H:m:s", "yyyy/M/d H:m", "yyyy-M-d'T'H:m:s")
# The same, plus the plain ISO form with a space, for free-form profiling.
MIXED_TIME_FORMATS = SHEET_TIME_FORMATS + ("yyyy-M-d H:m:s",)
# Cell values rendered by the workbook decoder, and saved progress marks.
ISO_SECONDS = ("yyyy-MM-dd HH:mm:ss",)
# Progress marks of the scribe job.
SLASH_MARK_FORMATS = ("yyyy/M/d H:m:s", "yyyy/M/d H:m")

EXCEL_EPOCH = "1899-12-30"

_FIELDS = {"yyyy": (0, r"(\d{4})"), "MM": (1, r"(\d{2})"), "M": (1, r"(\d{1,2})"),
           "dd": (2, r"(\d{2})"), "d": (2, r"(\d{1,2})"), "HH": (3, r"(\d{2})"),
           "H": (3, r"(\d{1,2})"), "mm": (4, r"(\d{2})"), "m": (4, r"(\d{1,2})"),
           "ss": (5, r"(\d{2})"), "s": (5, r"(\d{1,2})")}
_TOKEN = re.compile(r"yyyy|MM|M|dd|d|HH|H|mm|m|ss|s|'[^']*'|.", re.S)


def _compile(fmt: str) -> tuple[str, list[int]]:
    """Translate a datetime pattern into a regex and the field order of its groups."""
    regex, order = [], []
    for tok in _TOKEN.findall(fmt):
        if tok in _FIELDS:
            idx, rx = _FIELDS[tok]
            regex.append(rx)
            order.append(idx)
        elif tok.startswith("'"):
            regex.append(re.escape(tok[1:-1]))
        else:
            regex.append(re.escape(tok))
    return "^" + "".join(regex) + "$", order


def parse_time(c, formats=SHEET_TIME_FORMATS, trim: bool = True) -> Column:
    """Parse text under the first pattern whose shape matches; NULL otherwise.

    Missing fields (seconds in ``yyyy/M/d H:m``) default to zero. The result is
    a ``timestamp_ntz`` (naive local time, as the sheets record it). For a
    column of a large table prefer :func:`with_time`, which evaluates the
    shared work once per row.
    """
    text = trim_ws(c) if trim else as_col(c)
    out = None
    for rx, order in (_compile(fmt) for fmt in formats):
        parts = [F.lit(0)] * 6
        for group, field in enumerate(order, start=1):
            parts[field] = F.regexp_extract(text, rx, group).try_cast("int")
        ts = F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)"))
        cond = text.rlike(rx)
        out = F.when(cond, ts) if out is None else out.when(cond, ts)
    return out.otherwise(F.lit(None).cast("timestamp_ntz"))


def with_time(df: DataFrame, out: str, src, formats=SHEET_TIME_FORMATS, trim: bool = True) -> DataFrame:
    """Add ``out``: ``src`` parsed as :func:`parse_time` does, at a third of the cost.

    The trimmed text and its digit runs are computed once, in their own
    projections (Catalyst keeps a projection apart when merging it would
    repeat a costly expression), then one combined shape check decides. This
    needs every pattern to list year, month, day, hour, minute[, second] in
    that order; other patterns fall back to :func:`parse_time`.
    """
    compiled = [_compile(fmt) for fmt in formats]
    if not all(order[:5] == [0, 1, 2, 3, 4] and order == sorted(order) for _, order in compiled):
        return df.withColumn(out, parse_time(src, formats, trim))
    shape = "|".join(f"(?:{rx})" for rx, _ in compiled)
    t, p = f"_{out}_text", f"_{out}_parts"
    staged = (df.withColumn(t, trim_ws(src) if trim else as_col(src))
              .withColumn(p, F.split(t, "[^0-9]+", -1)))
    fields = [F.get(p, i).try_cast("int") for i in range(5)]
    sec = F.coalesce(F.get(p, 5).try_cast("int"), F.lit(0)).cast("decimal(16,6)")
    return (staged.withColumn(out, F.when(F.col(t).rlike(shape), F.try_make_timestamp_ntz(*fields, sec)))
            .drop(t, p))


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def to_datetime(value) -> dt.datetime:
    """Normalise a datetime, date or ISO text to a naive datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def excel_day(ts) -> Column:
    """Whole days from 1899-12-30 to the date of ``ts`` (spreadsheet day number)."""
    return F.datediff(F.to_date(as_col(ts)), F.lit(EXCEL_EPOCH).cast("date")).cast("int")


def sort_key(ts, row) -> Column:
    """Spreadsheet day number plus row / 10^6, exact to six decimals."""
    micro = excel_day(ts).cast("decimal(20,0)") * F.lit(1000000) + as_col(row).cast("decimal(20,0)")
    return (micro / F.lit(1000000).cast("decimal(20,0)")).cast("decimal(12,6)")


def format_time(ts, style: str = "name") -> Column:
    """Render a time as published: in names, in XML, or in CSV batches."""
    patterns = {
        "name": "yyyy-MM-dd'T'HH.mm.ss",
        "xml": "yyyy-MM-dd'T'HH:mm:ss",
        "csv": "yyyy/MM/dd HH:mm:ss",
        "iso": "yyyy-MM-dd HH:mm:ss",
    }
    return F.date_format(as_col(ts), patterns[style])


EPOCH = "1970-01-01 00:00:00"


def bucket_start(ts, minutes: int) -> Column:
    """Start of the bucket of ``minutes`` holding ``ts``, aligned to 1970-01-01.

    Exact integer arithmetic on microseconds; NULL stays NULL. (``window()``
    would also add a filter dropping NULL times from the whole plan.)
    """
    width = int(minutes) * 60 * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), as_col(ts))
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(width)), ts_lit(EPOCH))


def age_days(ts, as_of) -> Column:
    """floor((as_of - ts) / 1 day), a file age in whole days."""
    micros = F.timestamp_diff("MICROSECOND", as_col(ts), ts_lit(as_of))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def date_serial(ts, prefix: str, as_of) -> Column:
    """Prefix plus yyMMdd of the time's date, falling back to the run date."""
    day = F.coalesce(F.to_date(as_col(ts)), F.lit(to_datetime(as_of).date()))
    return F.concat(F.lit(prefix), F.date_format(day, "yyMMdd"))
