"""Files in and out: workbooks, CSV exports, named documents, keyed tables, streams."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import tempfile
import zipfile

from pyspark.sql import functions as F
from lotline.streaming import ingest, peaks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def small_workbook() -> bytes:
    """A two-sheet workbook written by hand: shared strings with a rich-text
    run and a phonetic reading, an inline string, a date-styled number, an
    error, a formula with its cached value and a boolean."""
    sheet1 = (f'<worksheet xmlns="{MAIN}"><sheetData><row r="1">'
              '<c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
              '<c r="C1" t="inlineStr"><is><t xml:space="preserve"> two\nlines </t></is></c></row>'
              '<row r="3"><c r="A3" s="1"><v>45647.5</v></c><c r="B3" t="e"><v>#DIV/0!</v></c>'
              '<c r="AA3"><f>1+1</f><v>2</v></c><c r="AB3" t="b"><v>1</v></c><c r="AC3"/></row>'
              '</sheetData></worksheet>')
    sheet2 = f'<worksheet xmlns="{MAIN}"><sheetData><row r="2"><c r="B2"><v>-1.00</v></c></row></sheetData></worksheet>'
    sst = (f'<sst xmlns="{MAIN}"><si><t>合格</t></si>'
           '<si><r><t>ab</t></r><r><t>c</t></r><rPh><t>ふりがな</t></rPh></si></sst>')
    wb = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name=" THK (2) " sheetId="1" r:id="rId1"/>'
          '<sheet name="data" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
    styles = (f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy/m/d h:mm"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, body in [("xl/workbook.xml", wb), ("xl/_rels/workbook.xml.rels", rels),
                           ("xl/sharedStrings.xml", sst), ("xl/styles.xml", styles),
                           ("xl/worksheets/sheet1.xml", sheet1), ("xl/worksheets/sheet2.xml", sheet2)]:
            z.writestr(name, body)
    return buf.getvalue()


READING = ("src_path string, src_row long, res_time string, pt_name string, ch1_data double, ch2_data double, "
           "ch3_data double, ch4_data double, ch5_data double, ch6_data double")


def _reading(path, row, time, pt, v):
    return (path, row, time, pt, v, 1.0, 1.0, 1.0, 1.0, 1.0)


def test_stream_ingest_publishes_each_reading_once(spark):
    root = scratch()
    src, table, rej, ck = (os.path.join(root, d) for d in ("in", "t", "r", "ck"))
    first = [_reading("/a", 2, "2026/01/01 00:10", "P01", 1.0), _reading("/a", 3, "junk", "P01", 2.0)]
    spark.createDataFrame(first, READING).write.parquet(os.path.join(src, "d=1"))
    ingest.ingest_particles(spark, src, spark.read.parquet(os.path.join(src, "d=1")).schema, table, rej, ck)
    # The second delivery repeats a reading already published.
    second = first + [_reading("/b", 2, "2026/01/01 00:20", "P02", 3.0)]
    spark.createDataFrame(second, READING).write.parquet(os.path.join(src, "d=2"))
    ingest.ingest_particles(spark, src, spark.read.parquet(os.path.join(src, "d=1")).schema, table, rej, ck)
    got = sorted((r["src_path"], r["src_row"]) for r in ingest.read_table(spark, table).collect())
    assert got == [("/a", 2), ("/b", 2)]
    assert [r["src_row"] for r in ingest.read_table(spark, rej).collect()] == [3]


def test_new_files_are_compared_with_their_months_only(spark):
    table = os.path.join(scratch(), "t")
    keys = ["src_path", "src_row"]
    old = [(f"/p/2026{m:02}05.xls", i) for m in range(1, 7) for i in range(3)] + [("/p/undated.xls", 1), (None, 1)]
    ingest.append_new(spark.createDataFrame(old, "src_path string, src_row long"), table, keys)
    batch = spark.createDataFrame([*old[-5:-2], ("/p/20260607_b.xls", 1)], "src_path string, src_row long")
    rows = batch.withColumns({"month": ingest.month_of("src_path"), "bucket": ingest.bucket_of("src_path")})
    compared = ingest.stored_keys(spark.read.parquet(table), rows, keys)
    assert {r["src_path"] for r in compared.collect()} == {"/p/20260605.xls"}
    scan = compared._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*month[^\]]*202606", scan)
    ingest.append_new(batch, table, keys)
    assert ingest.read_table(spark, table).count() == len(old) + 1


def test_peak_stream_emits_closed_buckets_once(spark):
    root = scratch()
    src, out, ck = (os.path.join(root, d) for d in ("in", "out", "ck"))
    rows = [_reading("/a", 2, "2026/01/01 00:10", "P01", 5.0), _reading("/a", 3, "2026/01/01 01:00", "P01", 9.0),
            _reading("/a", 4, "2026/01/01 01:30", "P01", 9.0), _reading("/a", 5, "2026/01/01 02:00", "P01", 1.0),
            _reading("/a", 6, "2026/01/05 00:00", None, None)]
    df = spark.createDataFrame(rows, READING)
    df.write.parquet(os.path.join(src, "d=1"))
    peaks.run_bucket_peaks(spark, src, df.schema, out, ck)
    df.limit(0).write.parquet(os.path.join(src, "d=2"))
    spark.createDataFrame([_reading("/z", 0, "2026/01/09 00:00", None, None)], READING).write.parquet(
        os.path.join(src, "d=3"))
    peaks.run_bucket_peaks(spark, src, df.schema, out, ck)
    got = sorted((r["bucket_start"], r["src_row"]) for r in spark.read.parquet(out).collect())
    assert got == [(dt.datetime(2026, 1, 1, 0, 0), 3), (dt.datetime(2026, 1, 1, 2, 0), 5)]
