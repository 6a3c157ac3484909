"""DuckDB expression snippets for the reference SQL kept beside each job.

The reference SQL states what a job returns in a second engine, so tests can
compare the Spark plan with it. These helpers spell the shared rules
(trimming, plain numbers, time shapes) in DuckDB's dialect.
"""

from __future__ import annotations

import re

# White space removed by trimming: the same set as the Spark expressions.
WS = (r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
PLAIN = r"[+-]?[0-9]+(\.[0-9]+)?"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"coalesce({trim(x)} = '', true)"


def plain(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({trim(x)}, '{PLAIN}') THEN CAST({trim(x)} AS DOUBLE) END)"


def failed(x: str) -> str:
    return f"coalesce({trim(x)} <> '' AND NOT regexp_full_match({trim(x)}, '{PLAIN}'), false)"


_FIELD = {"yyyy": r"(\d{4})", "MM": r"(\d{2})", "M": r"(\d{1,2})", "dd": r"(\d{2})", "d": r"(\d{1,2})",
          "HH": r"(\d{2})", "H": r"(\d{1,2})", "mm": r"(\d{2})", "m": r"(\d{1,2})", "ss": r"(\d{2})",
          "s": r"(\d{1,2})"}
_ORDER = {"yyyy": 0, "MM": 1, "M": 1, "dd": 2, "d": 2, "HH": 3, "H": 3, "mm": 4, "m": 4, "ss": 5, "s": 5}
_TOKEN = re.compile(r"yyyy|MM|M|dd|d|HH|H|mm|m|ss|s|'[^']*'|.", re.S)


def parse(x: str, formats, do_trim: bool = True) -> str:
    """First matching time shape, assembled and validated; NULL otherwise."""
    t = trim(x) if do_trim else x
    whens = []
    for fmt in formats:
        rx, order = "", []
        for tok in _TOKEN.findall(fmt):
            if tok in _FIELD:
                rx += _FIELD[tok]
                order.append(_ORDER[tok])
            elif tok.startswith("'"):
                rx += re.escape(tok[1:-1])
            else:
                rx += re.escape(tok)
        parts = ["0"] * 6
        for g, f in enumerate(order, start=1):
            parts[f] = f"CAST(regexp_extract({t}, '^{rx}$', {g}) AS INTEGER)"
        text = ("printf('%04d-%02d-%02d %02d:%02d:%02d', " + ", ".join(parts) + ")")
        whens.append(f"WHEN regexp_full_match({t}, '{rx}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S')")
    return "(CASE " + " ".join(whens) + " END)"


SHEET = ("yyyy/M/d H:m:s", "yyyy/M/d H:m", "yyyy-M-d'T'H:m:s")
MIXED = SHEET + ("yyyy-M-d H:m:s",)
ISO = ("yyyy-MM-dd HH:mm:ss",)


def sheet_time(x: str) -> str:
    return parse(x, SHEET)


def bucket(ts: str, minutes: int = 120) -> str:
    return f"time_bucket(INTERVAL '{minutes} minutes', {ts}, TIMESTAMP '1970-01-01 00:00:00')"


def excel_day(ts: str) -> str:
    return f"CAST(date_diff('day', DATE '1899-12-30', CAST({ts} AS DATE)) AS INTEGER)"


def sort_key(ts: str, row: str) -> str:
    return f"CAST({excel_day(ts)} + CAST({row} AS DECIMAL(18,6)) / 1000000 AS DECIMAL(12,6))"
