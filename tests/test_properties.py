"""Properties on generated text: parsing matches a plain-Python statement of
the rules, rows are either kept or rejected, and results ignore partitioning."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotline.functions import SHEET_TIME_FORMATS, plain_number, with_time
from lotline.operators.aggregate import bucket_peak
from lotline.operators.validate import cast_fields

PAD = st.sampled_from(["", " ", "\t", "　", "  "])
NUM = st.integers(min_value=0, max_value=99).map(str) | st.integers(min_value=0, max_value=9).map(lambda i: f"0{i}")


@st.composite
def time_texts(draw):
    y = draw(st.sampled_from(["2026", "1999", "2024", "26"]))
    sep = draw(st.sampled_from(["/", "-"]))
    mid = draw(st.sampled_from([" ", "T"]))
    parts = [draw(NUM) for _ in range(5)]
    secs = draw(st.booleans())
    text = f"{y}{sep}{parts[0]}{sep}{parts[1]}{mid}{parts[2]}:{parts[3]}" + (f":{parts[4]}" if secs else "")
    junk = draw(st.sampled_from(["", "", "", "x", " 12", ":00"]))
    return draw(PAD) + text + junk + draw(PAD)


def python_parse(text: str):
    t = re.sub(r"^[\s　]+|[\s　]+$", "", text)
    for rx in (r"(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})",
               r"(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})",
               r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})"):
        m = re.fullmatch(rx, t, re.ASCII)
        if m:
            f = [int(g) for g in m.groups()] + [0]
            try:
                return dt.datetime(*f[:6])
            except ValueError:
                return None
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(time_texts(), min_size=20, max_size=60))
def test_time_parsing_matches_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["t"] for r in with_time(df, "t", "v", SHEET_TIME_FORMATS).collect()]
    assert got == [python_parse(t) for t in texts]


NUMBER_TEXT = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{1,6}(\.[0-9]{1,4})?\Z"),
    st.sampled_from(["", " ", "-", "1.2.3", "#DIV/0!", "abc", ".5", "5.", "1e3", "N/A", "１２"]),
).flatmap(lambda s: PAD.map(lambda p: p + s + p))


def python_plain(text):
    t = re.sub(r"^[\s　]+|[\s　]+$", "", text)
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t, re.ASCII) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=20, max_size=60))
def test_plain_numbers_and_rejects_partition_input(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "src_row long, v string")
    got = {r["src_row"]: r["x"] for r in df.select("src_row", plain_number("v").alias("x")).collect()}
    assert [got[i] for i in range(len(texts))] == [python_plain(t) for t in texts]
    typed = cast_fields(df.withColumn("src_path", F.lit("p")), ["v"])
    kept, rejected = typed.filter("ok").count(), typed.filter(~F.col("ok")).count()
    assert kept + rejected == len(texts)
    assert rejected == sum(1 for t in texts if python_plain(t) is None and t.strip(" \t　") != "")


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["P1", "P2", None]), st.integers(0, 600),
                          st.one_of(st.none(), st.integers(0, 5).map(float))), min_size=5, max_size=40),
       st.integers(1, 7))
def test_bucket_peaks_ignore_partitioning(spark, rows, parts):
    base = dt.datetime(2026, 1, 1)
    data = [(pt, base + dt.timedelta(minutes=m), v, "f", i) for i, (pt, m, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "pt string, time timestamp_ntz, v double, src_path string, src_row long")
    one = sorted(tuple(r) for r in bucket_peak(df, ["pt"], "time", "v").collect())
    many = sorted(tuple(r) for r in bucket_peak(df.repartition(parts), ["pt"], "time", "v").collect())
    assert one == many
