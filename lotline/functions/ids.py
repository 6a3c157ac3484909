"""Identifier expressions: part codes, serials, probe labels, verdicts, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions._util import as_col
from lotline.functions.text import safe_name, trim_ws
from lotline.functions.times import format_time

# Part codes on run sheets: 'QJ' followed by any six characters.
PART_CODE = r"(?s)QJ.{6}"
# Verdict token written by the step-height tool for a pass.
PASS_TOKEN = "合格"


def extract_part(c, prefix: str = "X", pattern: str = PART_CODE) -> Column:
    """Prefix plus the first part code in free text; NULL when there is none."""
    return F.concat(F.lit(prefix), F.regexp_substr(as_col(c), F.lit(pattern)))


def prefix_part(c, starts: str = "QJ", prefix: str = "X") -> Column:
    """Prefix only values that start with ``starts``; others pass unchanged."""
    v = as_col(c)
    return F.when(v.startswith(starts), F.concat(F.lit(prefix), v)).otherwise(v)


def short_serial(lot) -> Column:
    """Characters 5 to 9 of a lot code, with no length check."""
    return F.substring(as_col(lot), 5, 5)


def site_serial(serial, site) -> Column:
    """``serial_site``, the per-site document serial."""
    return F.concat(as_col(serial), F.lit("_"), as_col(site))


def verdict(c, pass_token: str = PASS_TOKEN) -> Column:
    """'Passed' for exactly the pass token, 'Fail' for anything else (blank included)."""
    return F.when(as_col(c) == pass_token, F.lit("Passed")).otherwise(F.lit("Fail"))


def probe_label(c) -> Column:
    """Split a probe label ``serial_site-loc`` into a struct.

    With exactly one '_' the text after it must hold a '-' (site before the first
    '-', loc after it), else the label is invalid and all fields are NULL. Without
    exactly one '_', the whole label is the serial and site and loc are empty.
    """
    label = trim_ws(c)
    parts = F.split(label, "_", -1)
    one = F.size(parts) == 2
    after = F.get(parts, 1)
    dash = F.instr(after, "-")
    site = F.substring_index(after, "-", 1)
    loc = F.substring(after, dash + 1, 1 << 30)
    valid = F.when(one, dash > 0).otherwise(F.lit(True))
    return F.struct(
        label.alias("label"),
        F.when(one & (dash > 0), F.get(parts, 0)).when(~one, label).alias("serial"),
        F.when(one & (dash > 0), site).when(~one, F.lit("")).alias("site"),
        F.when(one & (dash > 0), loc).when(~one, F.lit("")).alias("loc"),
        valid.alias("valid"),
    )


def tool_from_name(name, keywords, default: str = "UNKNOWN") -> Column:
    """The first keyword found in a file name, case-blind, else ``default``."""
    upper = F.upper(as_col(name))
    out = None
    for kw in keywords:
        cond = upper.contains(kw.upper())
        out = F.when(cond, F.lit(kw)) if out is None else out.when(cond, F.lit(kw))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def document_name(site: str, family: str, operation: str, part, serial, test_time,
                  pointer: bool = False) -> Column:
    """Deterministic result-document file name built from header values.

    Pointer documents spell the keys ``Partnumber`` and ``Serialnumber``.
    """
    part_key, serial_key = ("Partnumber", "Serialnumber") if pointer else ("PartNumber", "SerialNumber")
    return F.concat(
        F.lit(f"Site={site},ProductFamily={family},Operation={operation},{part_key}="),
        safe_name(part),
        F.lit(f",{serial_key}="),
        safe_name(serial),
        F.lit(",Testdate="),
        format_time(test_time, "name"),
        F.lit(".xml"),
    )
