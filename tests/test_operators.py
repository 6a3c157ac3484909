"""Operators and jobs on small tables built here, including odd rows."""

from __future__ import annotations

import datetime as dt

from lotline.operators.aggregate import bucket_peak, latest_per_key, stage_counts
from lotline.operators.enrich import classify_material, enrich_lots
from lotline.operators.sheets import detect_header, latest_sheet, stride_records
from lotline.operators.validate import cast_fields
from lotline.plans.sputter import bar_thickness, saved_mark, start_mark

T = dt.datetime
CELL = "path string, sheet string, sheet_idx int, row int, col int, value string, kind string"


def test_latest_versioned_sheet(spark):
    sheets = ["THK", "THK(2)", " THK (10) ", "THK old"]
    cells = spark.createDataFrame([("/f", s, i + 1, 1, 1, "x", "text") for i, s in enumerate(sheets)], CELL)
    row = latest_sheet(cells, "THK").first()
    assert (row["sheet"], row["version"]) == (" THK (10) ", 10)


def test_detect_header_row(spark):
    names = [f"h{i}" for i in range(12)]
    rows = [("/f", "s", 1, 2, c + 1, names[c], "text") for c in range(11)]
    rows += [("/f", "s", 1, 4, c + 1, names[c].upper(), "text") for c in range(12)]
    rows += [("/g", "s", 1, 3, 1, "nothing", "text")]
    cells = spark.createDataFrame(rows, CELL)
    got = {r["path"]: r["header_row"] for r in detect_header(cells, names, min_hits=12).collect()}
    assert got == {"/f": 4, "/g": 1}


def test_stride_records_ignore_partial_group(spark):
    rows = []
    for c in range(9):
        col = 3 + c + (1 if c >= 4 else 0)
        rows.append(("/f", "macro", 1, 11, col, f"L{c}", "text"))
        rows.append(("/f", "macro", 1, 214, col, str(c), "number"))
    probes = stride_records(spark.createDataFrame(rows, CELL), "macro", (3, 139), 11, 214).collect()
    assert sorted(r["k"] for r in probes) == [0, 1]


def test_cast_fields_reject_text_keep_blank(spark):
    df = spark.createDataFrame([("p", 1, "abc", ""), ("p", 2, " 1.5", None)], "src_path string, src_row long, a string, b string")
    rows = cast_fields(df, ["a", "b"]).orderBy("src_row").collect()
    assert (rows[0]["ok"], rows[0]["failed"], rows[0]["a"], rows[0]["b"]) == (False, ["a"], None, None)
    assert (rows[1]["ok"], rows[1]["failed"], rows[1]["a"]) == (True, [], 1.5)


def test_marks_inclusive_and_corrupt_default(spark):
    marks = spark.createDataFrame([("j1", "2026-12-20 10:00:00"), ("j2", "not a time"), ("j3", "")],
                                  "job string, mark string")
    assert saved_mark(marks, "j1") == T(2026, 12, 20, 10)
    assert start_mark(marks, "j2", "2027-01-01 00:00:00", 30) == T(2026, 12, 2)
    assert start_mark(marks, "j3", "2027-01-01 00:00:00", 30) == T(2026, 12, 2)
    assert start_mark(marks, "nope", "2027-01-01 00:00:00", 10) == T(2026, 12, 22)
    cols = ("src_path string, src_row long, start_time timestamp_ntz, operator string, tool string, serial string, "
            + ", ".join(f"site{i} string" for i in range(1, 6)) + ", "
            + ", ".join(f"thk{i} string" for i in range(1, 6)) + ", thk_avg string")
    base = ["S1", "S2", "S3", "S4", "S5", "1.0", "2.0", "3.0", "4.0", "5.0", "3.0"]
    rows = [("p", 101, T(2026, 12, 20, 10), "op", "t", " AB123　", *base),
            ("p", 102, T(2026, 12, 20, 9, 59), "op", "t", "AB123", *base),
            ("p", 103, T(2026, 12, 21), "op", "t", "AB123", *base[:5], "abc", *base[6:]),
            ("p", 104, T(2026, 12, 20, 10), "op", "t", "AB123", *base)]
    sputter = spark.createDataFrame(rows, cols)
    lots = spark.createDataFrame([("AB123", "XQJ", "25A0AB123")], "serial string, part_number string, lot9 string")
    docs, rejects = bar_thickness(sputter, lots, T(2026, 12, 20, 10))
    got = [(r["serial"], r["start_time"], r["sort_number"]) for r in docs.collect()]
    assert got == [("AB123", T(2026, 12, 20, 10), 103)]
    assert [r["src_row"] for r in rejects.collect()] == [103]


def test_material_rules_first_match(spark):
    rules = spark.createDataFrame([(1, "EML chip", "P1", "C1", "A1"), (2, "EML", "P2", "C2", None)],
                                  "priority int, pattern string, part_number string, chip_number string, "
                                  "assembly_number string")
    df = spark.createDataFrame([("EML chip AR/HR",), ("EML bar",), ("DFB",), (None,)], "material string")
    got = sorted((r["material"], r["priority"]) for r in classify_material(df, rules).collect())
    assert got == [("EML bar", 2), ("EML chip AR/HR", 1)]


def test_bucket_peak_ties_and_buckets(spark):
    rows = [("P", T(2026, 1, 1, 0, 10), 5.0, "f", 1), ("P", T(2026, 1, 1, 1, 0), 9.0, "f", 2),
            ("P", T(2026, 1, 1, 1, 30), 9.0, "f", 3), ("P", T(2026, 1, 1, 2, 0), 1.0, "f", 4),
            (None, T(2026, 1, 1, 2, 0), 99.0, "f", 5), ("P", None, 99.0, "f", 6), ("P", T(2026, 1, 1, 3, 0), None, "f", 7)]
    df = spark.createDataFrame(rows, "pt string, time timestamp_ntz, v double, src_path string, src_row long")
    got = sorted((r["bucket_start"], r["src_row"]) for r in bucket_peak(df, ["pt"], "time", "v").collect())
    assert got == [(T(2026, 1, 1, 0, 0), 2), (T(2026, 1, 1, 2, 0), 4)]
    # Results do not depend on partitioning.
    again = bucket_peak(df.repartition(5, "src_row"), ["pt"], "time", "v")
    assert sorted((r["bucket_start"], r["src_row"]) for r in again.collect()) == got


def test_latest_per_key_idempotent(spark):
    df = spark.createDataFrame([("a", 1, "p", 1), ("a", 1, "p", 3), ("a", 1, "p", 3), ("b", 1, "q", 2)],
                               "serial string, t int, src_path string, src_row long")
    got = sorted((r["serial"], r["src_row"], r["n"]) for r in
                 latest_per_key(df, ["serial", "t"], count_as="n").collect())
    assert got == [("a", 3, 3), ("b", 2, 1)]


def test_stage_counts_include_zero(spark):
    df = spark.createDataFrame([("kept",), ("bad",)], "stage string")
    got = {r["stage"]: r["rows"] for r in stage_counts(df, "stage", ["bad", "old", "kept"]).collect()}
    assert got == {"bad": 1, "old": 0, "kept": 1}


def test_enrich_drops_unknown_and_null_part(spark):
    lots = spark.createDataFrame([("A", "P", "L"), ("B", None, "L2")], "serial string, part_number string, lot9 string")
    df = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "serial string")
    assert enrich_lots(df, lots).count() == 2


def test_sketch_rollup_matches_distinct_counts(spark):
    from lotline.plans.serials import daily_serial_sketches, rollup_serials

    events = spark.createDataFrame(
        [(f"S{i % 37}", "sputter", T(2026, 1, 1 + i % 28, 3)) for i in range(300)]
        + [(f"S{i}", "afm", T(2026, 2, 1 + i % 5)) for i in range(12)],
        "serial string, operation string, time timestamp_ntz")
    got = {(r["operation"], r["period"]): r["approx_serials"]
           for r in rollup_serials(daily_serial_sketches(events)).collect()}
    assert got == {("sputter", dt.date(2026, 1, 1)): 37.0, ("afm", dt.date(2026, 2, 1)): 12.0}
