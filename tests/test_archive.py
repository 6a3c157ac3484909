"""Results written to XML archives and read back."""

from __future__ import annotations

import datetime
import glob

from lotline.sinks.archive import archived_results, read_archive, write_archive

TEXTS = [None, "", " outer ", "a\nb", "a\r\nb\tc", "\r", "<&>\"'", "\\n \\s\\", "null", "]]>", "&amp;", '"', "装置　1号", "\u0085x ", "😀"]


def test_archive_keeps_odd_text_and_nulls(spark, tmp_path):
    when = datetime.datetime(2026, 3, 1, 4, 5, 6, 789012)
    rows = [(f"S{i}", when, text, text, text, float(i), None, 1e-7) for i, text in enumerate(TEXTS)]
    results = spark.createDataFrame(rows, "serial string, at timestamp_ntz, part_number string, lot9 string, operator string, a double, b double, c double")
    path = str(tmp_path / "archive")
    write_archive(archived_results(results.repartition(8), "made_up", "at", ["a", "b", "c"]), path)
    assert len(glob.glob(f"{path}/part-*")) == 1
    found = {tuple(r) for r in read_archive(spark, path).collect()}
    assert found == {("made_up", s, t, n, *text, v) for s, t, *text, a, b, c in rows for n, v in (("a", a), ("b", b), ("c", c))}


def test_archive_leaves_out_what_xml_forbids(spark, tmp_path):
    rows = spark.createDataFrame([("a\x00\x0bb", datetime.datetime(2026, 3, 1), "\x1f", None, "￿", 1.0)], "serial string, at timestamp_ntz, part_number string, lot9 string, operator string, a double")
    write_archive(archived_results(rows, "made_up", "at", ["a"]), str(tmp_path / "archive"))
    assert [(r.serial, r.part_number, r.lot9, r.operator) for r in read_archive(spark, str(tmp_path / "archive")).collect()] == [("ab", "", None, "")]
