"""Operators over the long cell table ``cells(path, sheet, sheet_idx, row, col,
value, kind)`` (1-based positions, blank cells absent).

A sheet is never materialised as a grid: regions, transposed blocks and probe
strides are pivots of the cells that fall in the wanted range, grouped by
file. Every grouping carries the path, so one plan handles any number of files
and parallelises across them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions import WS, float_number, trim_ws


def on_sheet(cells: DataFrame, sheet: str) -> DataFrame:
    """Cells of sheets with exactly this name."""
    return cells.filter(F.col("sheet") == sheet)


def sheet_region(cells: DataFrame, sheet: str, first_col: int, last_col: int,
                 first_row: int) -> DataFrame:
    """Rows of a column range below a skipped prefix, as positional arrays.

    One row per (path, row) holding at least one cell in the range; ``vals``
    holds the values of columns ``first_col..last_col``, NULL where absent.
    """
    return region_rows(on_sheet(cells, sheet), first_col, last_col, first_row)


def region_rows(cells: DataFrame, first_col: int, last_col: int, first_row: int) -> DataFrame:
    """As :func:`sheet_region`, for cells of a single sheet per file."""
    region = cells.filter(
        (F.col("row") >= first_row) & F.col("col").between(first_col, last_col))
    vals = [F.max(F.when(F.col("col") == c, F.col("value"))) for c in range(first_col, last_col + 1)]
    return region.groupBy("path", "row").agg(F.array(*vals).alias("vals"))


def region_columns(cells: DataFrame, sheet: str, cols, rows) -> DataFrame:
    """Distinct (path, col) of a sheet holding a cell in the given rows and columns."""
    lo, hi = cols
    return (on_sheet(cells, sheet)
            .filter(F.col("col").between(lo, hi) & F.col("row").isin(list(rows)))
            .select("path", "col").distinct())


def drop_empty_columns(cells: DataFrame, sheet: str, cols, rows) -> DataFrame:
    """Number the non-blank columns of a region 0, 1, 2, ... per file.

    Wholly blank columns are dropped and later positions shift left, as
    positional layouts expect. The window is per file, and a file's region is
    bounded by its column range.
    """
    w = Window.partitionBy("path").orderBy("col")
    return (region_columns(cells, sheet, cols, rows)
            .withColumn("pos", (F.dense_rank().over(w) - 1).cast("int")))


def layout_mismatch(cells: DataFrame, sheet: str, cols, rows, width: int = 4) -> DataFrame:
    """Files having the sheet whose compacted region width is not a multiple of ``width``."""
    lo, hi = cols
    in_region = F.col("col").between(lo, hi) & F.col("row").isin(list(rows))
    return (on_sheet(cells, sheet)
            .groupBy("path")
            .agg(F.count_distinct(F.when(in_region, F.col("col"))).cast("int").alias("width"))
            .filter(F.col("width") % width != 0))


def sheet_list(cells: DataFrame) -> DataFrame:
    """Distinct (path, sheet, sheet_idx)."""
    return cells.select("path", "sheet", "sheet_idx").distinct()


def sheet_version(sheet_col, base: str) -> F.Column:
    """Version of a sheet named ``base`` (0) or ``base (n)`` (n), else NULL."""
    name = trim_ws(sheet_col)
    numbered = rf"^\Q{base}\E *\(([0-9]+)\)$"
    return (F.when(name == base, F.lit(0))
            .when(name.rlike(numbered), F.regexp_extract(name, numbered, 1).try_cast("int")))


def latest_sheet(cells: DataFrame, base: str) -> DataFrame:
    """Per file, the sheet with the highest version of ``base``; ties to the
    later sheet. Files without such a sheet are absent."""
    return (sheet_list(cells)
            .withColumn("version", sheet_version(F.col("sheet"), base))
            .filter(F.col("version").isNotNull())
            .groupBy("path")
            .agg(F.max_by(F.struct("sheet", "sheet_idx", "version"),
                          F.struct("version", "sheet_idx")).alias("b"))
            .select("path", "b.sheet", "b.sheet_idx", "b.version"))


def resolve_sheet(cells: DataFrame, wanted: str) -> DataFrame:
    """Find the intended sheet: exact name (tier 1), equal ignoring case and
    white space (2), containing it (3), else the first sheet (4)."""
    norm = F.lower(F.regexp_replace("sheet", f"{WS}+", ""))
    want = "".join(wanted.split()).lower()
    tier = (F.when(F.col("sheet") == wanted, 1).when(norm == want, 2)
            .when(norm.contains(want), 3).otherwise(4))
    return (sheet_list(cells).withColumn("tier", tier.cast("int"))
            .groupBy("path")
            .agg(F.min_by(F.struct("sheet", "sheet_idx", "tier"), F.struct("tier", "sheet_idx")).alias("b"))
            .select("path", "b.sheet", "b.sheet_idx", "b.tier"))


def detect_header(cells: DataFrame, expected, min_hits: int = 12, top: int = 30) -> DataFrame:
    """First row (within ``top``) with at least ``min_hits`` expected names, else 1.

    Names compare trimmed and lower-cased. A partial aggregate per row, then a
    second one per sheet; every sheet present gets a row.
    """
    names = [e.lower() for e in expected]
    hit = F.lower(trim_ws("value")).isin(names) & (F.col("row") <= top)
    per_row = cells.groupBy("path", "sheet", "row").agg(F.count_if(hit).alias("hits"))
    return (per_row.groupBy("path", "sheet")
            .agg(F.min(F.when(F.col("hits") >= min_hits, F.col("row"))).alias("h"))
            .select("path", "sheet", F.coalesce("h", F.lit(1)).cast("int").alias("header_row")))


def transpose_block(cells: DataFrame, first_col: int, rows: dict, key_row: int) -> DataFrame:
    """Cut a block from ``first_col`` rightwards; each column becomes a record.

    ``rows`` maps a field name to its sheet row. A column holding any cell in
    those rows is a record; records without a cell in ``key_row`` drop.
    Returns path, sheet, col and one value and kind per field.
    """
    wanted = list(rows.values())
    block = cells.filter((F.col("col") >= first_col) & F.col("row").isin(wanted))
    aggs = []
    for name, r in rows.items():
        aggs.append(F.max(F.when(F.col("row") == r, F.col("value"))).alias(name))
    aggs.append(F.max(F.col("row") == key_row).alias("_has_key"))
    return (block.groupBy("path", "sheet", "col").agg(*aggs)
            .filter("_has_key").drop("_has_key"))


def stride_records(cells: DataFrame, sheet: str, cols, label_row: int, data_row: int,
                   width: int = 4) -> DataFrame:
    """Probe records from every ``width`` compacted columns.

    Columns of the region (on either row) are renumbered per file; probe k has
    its label on ``label_row`` at position width*k, and on ``data_row`` volt,
    current A, an unused value and current B at positions width*k .. width*k+3.
    A partial last group is ignored.
    """
    numbered = drop_empty_columns(cells, sheet, cols, (label_row, data_row))
    lo, hi = cols
    vals = (on_sheet(cells, sheet)
            .filter(F.col("col").between(lo, hi) & F.col("row").isin(label_row, data_row))
            .join(numbered, ["path", "col"]))
    k = F.floor(F.col("pos") / width).cast("int")
    off = F.col("pos") % width

    def at(r, o, what="value"):
        return F.max(F.when((F.col("row") == r) & (off == o), F.col(what)))

    # Positions are contiguous after compaction, so a group is complete
    # exactly when it holds its last offset.
    return (vals.withColumn("k", k)
            .groupBy("path", "k")
            .agg(at(label_row, 0).alias("label"),
                 float_number(at(data_row, 0)).alias("volt"),
                 float_number(at(data_row, 1)).alias("current_a"),
                 float_number(at(data_row, 3)).alias("current_b"),
                 F.max(off).alias("_last_off"))
            .filter(F.col("_last_off") == width - 1)
            .drop("_last_off"))
