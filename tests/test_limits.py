"""Large and damaged input: long CSV records, many rules, tiny numbers, broken pages and searches."""

import io
import json
import os
import zipfile

from lotline.functions import plain_decimal_text
from lotline.operators.enrich import classify_material


def test_thousands_of_material_rules(spark):
    rules = [(i, f"code{i:04d}", f"P{i}", "c", None) for i in range(1, 3001)] + [(0, "code2999 x", "best", "c", None)]
    table = spark.createDataFrame(rules, "priority int, pattern string, part_number string, chip_number string, assembly_number string")
    rows = spark.createDataFrame([(1, "a code2999 x"), (2, "code0007 code0003"), (2, "code0007 code0003"), (3, "none"), (4, None)], "n int, material string")
    found = sorted((r.n, r.part_number) for r in classify_material(rows, table).collect())
    assert found == [(1, "best"), (2, "P3"), (2, "P3")]
    assert classify_material(rows, table.limit(0)).count() == 0


def test_no_exponent_for_any_double(spark):
    values = [1.234567891e-9, -2.5e-19, 5e-324, 1.7976931348623157e308, 1e22, 3e-20]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(plain_decimal_text("x")).collect()]
    assert [float(t) for t in texts] == values
    assert not any(c in t for t in texts for c in "eE")


def workbook(cells: str) -> bytes:
    """A small workbook with one sheet of the given rows."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    links = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{links}"><sheets><sheet name="S" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="a" Target="s.xml"/></Relationships>')
        z.writestr("xl/s.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()
