"""Jobs over decoded workbook cells: regions, sheets, probes, films, steps.

Input is the long cell table ``cells(path, sheet, sheet_idx, row, col, value,
kind)``. Each job cuts its records out of the cells with filters and pivots
grouped by file, so files are processed in parallel and no sheet is ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions import (
    ISO_SECONDS,
    cut_at,
    excel_day,
    number_failed,
    parse_time,
    plain_number,
    prefix_part,
    probe_label,
    trim_ws,
    verdict,
)
from lotline.operators.aggregate import latest_per_key
from lotline.operators.counting import UNCOUNTED, Uncounted
from lotline.operators.enrich import enrich_lots
from lotline.operators.sheets import (
    detect_header,
    drop_empty_columns,
    latest_sheet,
    layout_mismatch,
    on_sheet,
    resolve_sheet,
    sheet_region,
    stride_records,
    transpose_block,
)
from lotline.operators.validate import recent_condition
from lotline.sources.catalog import recent_tree_files
from lotline.sources.tables import Tables
from lotline.plans import duck as _d

AS_OF = "2027-01-01 00:00:00"

# Probe (IV) workbooks: sheet, region columns C..EI, label and value rows, tool cell E4.
PROBE_SHEET = "macro"
PROBE_COLS = (3, 139)
LABEL_ROW = 11
DATA_ROW = 214
TOOL_CELL = (4, 5)

# Film workbooks: block from G20, one record per column.
FILM_FIRST_COL = 7
FILM_ROWS = {"time": 20, "part": 21, "serial": 22, "site": 23, "thickness": 24, "operator": 25}
MESA_ROWS = {"time": 20, "part": 21, "serial": 22, "site": 23, "thickness": 24,
             "refractive_index": 25, "operator": 26}

# Step-height workbooks: the numbered non-blank rows below the header row that
# carry the published fields (nine skipped rows come first).
STEP_FIELDS = {10: "Aa_EA", 11: "Aa_LD", 12: "Ah_EA", 13: "Ah_LD", 14: "Dh_EA", 15: "Dh_LD",
               16: "verdict", 17: "V_EA_Max", 18: "V_LD_Max"}
STEP_MEASURES = ["Aa_EA", "Aa_LD", "Ah_EA", "Ah_LD", "Dh_EA", "Dh_LD", "V_EA_Max", "V_LD_Max"]


def file_name(path_col) -> F.Column:
    return F.substring_index(path_col, "/", -1)


# ---- film thickness --------------------------------------------------------

def film_records(cells: DataFrame, base: str = "THK") -> tuple[DataFrame, DataFrame]:
    """(records, skipped files): one record per column of each file's latest
    versioned sheet. MESA files carry a refractive index row before the operator."""
    sheets = latest_sheet(cells, base)
    chosen = cells.join(sheets.select("path", "sheet", "sheet_idx"), ["path", "sheet", "sheet_idx"],
                        "left_semi")
    mesa = file_name(F.col("path")).contains("MESA")
    plain = transpose_block(chosen.filter(~mesa), FILM_FIRST_COL, FILM_ROWS, FILM_ROWS["time"])
    plain = plain.withColumn("refractive_index", F.lit(None).cast("string"))
    with_ri = transpose_block(chosen.filter(mesa), FILM_FIRST_COL, MESA_ROWS, MESA_ROWS["time"])
    skipped = (cells.select("path").distinct()
               .join(sheets.select("path"), "path", "left_anti")
               .withColumn("reason", F.lit("no matching sheet")))
    return plain.unionByName(with_ri), skipped


def film_batch(cells: DataFrame, as_of=AS_OF, days: int = 30, watch: Uncounted = UNCOUNTED) -> DataFrame:
    """Recent film thickness records with numeric thickness (and index)."""
    recs, _ = film_records(cells)
    mesa = file_name(F.col("path")).contains("MESA")
    t = watch(recs, "read").withColumns({
        "test_time": parse_time("time", ISO_SECONDS, trim=False),
        "thickness_value": plain_number("thickness"),
        "ri_value": plain_number("refractive_index"),
    })
    t = watch(t.filter(recent_condition("test_time", as_of, days=days)), "too_old")
    t = watch(t.filter(F.col("thickness_value").isNotNull() & (~mesa | F.col("ri_value").isNotNull())), "not_numeric")
    return t.select(F.col("path").alias("src_path"), F.col("col").cast("int").alias("col"), "sheet",
                    "serial", prefix_part("part").alias("part_number"), "site", "test_time",
                    F.col("thickness_value").alias("thickness"),
                    F.col("ri_value").alias("refractive_index"), "operator")


# ---- step height -----------------------------------------------------------

def step_records(cells: DataFrame, sheet: str = "data", header_row: int = 2,
                 first_col: int = 3) -> DataFrame:
    """One record per column holding a header cell, with its numbered fields.

    The header cell holds time, serial and type on separate lines. Rows below
    it that hold any cell are numbered from 1 per file; the fields sit on fixed
    numbers (blank spacer rows do not count).
    """
    data = on_sheet(cells, sheet).filter(F.col("col") >= first_col)
    rows = (data.filter(F.col("row") > header_row).select("path", "row").distinct()
            .withColumn("n", F.dense_rank().over(Window.partitionBy("path").orderBy("row")))
            .filter(F.col("n").isin(list(STEP_FIELDS))))
    body = data.join(rows, ["path", "row"])
    aggs = []
    for n, name in STEP_FIELDS.items():
        aggs.append(F.max(F.when(F.col("n") == n, F.struct("value", "kind"))).alias(name))
    fields = body.groupBy("path", "col").agg(*aggs)
    head = (data.filter(F.col("row") == header_row)
            .select("path", "col", F.split(F.col("value"), "\n", -1).alias("h")))
    return head.join(fields, ["path", "col"], "left")


def step_height(cells: DataFrame, lots: DataFrame, as_of=AS_OF, days: int = 31,
                watch: Uncounted = UNCOUNTED) -> tuple[DataFrame, DataFrame]:
    """(records, rejects): EA and LD result rows of recent step-height records."""
    rec = watch(step_records(cells), "read")
    t = rec.select(
        "path", "col",
        parse_time(F.get("h", 0), ISO_SECONDS, trim=False).alias("test_time"),
        trim_ws(F.get("h", 1)).alias("serial"), F.get("h", 2).alias("wg_type"),
        verdict(F.col("verdict.value")).alias("status"),
        *[F.col(f"{m}.value").alias(m) for m in STEP_MEASURES],
        *[(number_failed(F.col(f"{m}.value")) | F.coalesce(F.col(f"{m}.kind") == "error", F.lit(False)))
          .alias(f"{m}_bad") for m in STEP_MEASURES])
    t = watch(t.filter(recent_condition("test_time", as_of, days=days)), "too_old")
    t = watch(enrich_lots(t, lots, keep=("part_number",)), "unmatched_lot")
    bad = F.array_compact(F.array(*[F.when(F.col(f"{m}_bad"), F.lit(m)) for m in STEP_MEASURES]))
    t = t.withColumn("failed", bad)
    rejects = t.filter(F.size("failed") > 0)
    kept = watch(t.filter(F.size("failed") == 0), "rejected").withColumns({m: plain_number(m) for m in STEP_MEASURES})
    variants = F.array(*[
        F.struct(F.lit(v).alias("variant"), F.col(f"Aa_{v}").alias("aa"), F.col(f"Ah_{v}").alias("ah"),
                 F.col(f"Dh_{v}").alias("dh"), F.col(f"V_{v}_Max").alias("v_max"))
        for v in ("EA", "LD")])
    long = kept.select("serial", "test_time", "part_number", "wg_type", "status",
                       F.col("col").cast("int").alias("sort_number"), F.col("path").alias("src_path"),
                       F.inline(variants))
    cols = ["serial", "test_time", "variant", "part_number", "wg_type", "aa", "ah", "dh", "v_max",
            "status", "sort_number", "src_path"]
    out = latest_per_key(watch(long, "split_variants").select(*cols), ["serial", "test_time", "variant"], columns=cols,
                         order=("src_path", "sort_number"))
    return watch(out, "replaced"), rejects


# ---- probe (IV) leakage ----------------------------------------------------

def probe_files(files: DataFrame, as_of=AS_OF, max_age_days: int = 10) -> DataFrame:
    """Recent probe workbooks: '.xlsm', no '$' or '~$' names, no dated folders."""
    recent = recent_tree_files(files, as_of, exclude_dirs=(), max_age_days=max_age_days)
    return (recent.filter(F.lower("name").endswith(".xlsm") & ~F.col("name").startswith("~$"))
            .select("path", "mtime"))


def probe_tools(cells: DataFrame) -> DataFrame:
    """The tool id of each file: text of E4 before its first '-'."""
    r, c = TOOL_CELL
    e4 = (on_sheet(cells, PROBE_SHEET).filter((F.col("row") == r) & (F.col("col") == c)
                                              & (F.col("kind") == "text"))
          .groupBy("path").agg(F.max(cut_at("value", "-")).alias("tool")))
    return e4


def labelled_probes(files: DataFrame, cells: DataFrame) -> DataFrame:
    """The probes of the given workbooks with their parsed label ``lbl``."""
    probes = stride_records(cells.join(files.select("path"), "path", "left_semi"), PROBE_SHEET, PROBE_COLS, LABEL_ROW, DATA_ROW)
    return probes.withColumn("lbl", probe_label("label"))


def iv_leakage(files: DataFrame, cells: DataFrame, lots: DataFrame, as_of=AS_OF,
               max_age_days: int = 10, watch: Uncounted = UNCOUNTED) -> tuple[DataFrame, DataFrame]:
    """(documents, malformed labels): the worst leakage per (file, serial, site)."""
    keep = probe_files(files, as_of, max_age_days)
    parsed = watch(labelled_probes(keep, cells), "read")
    bad = parsed.filter(~F.coalesce(F.col("lbl.valid"), F.lit(False)))
    good = watch(parsed.filter(F.col("lbl.valid")), "rejected").select(
        "path", "k", F.col("lbl.serial").alias("serial"), F.col("lbl.site").alias("site"),
        F.col("lbl.loc").alias("loc"), "volt",
        F.greatest("current_a", "current_b").alias("current"))
    worst = (good.groupBy("path", "serial", "site")
             .agg(F.min_by(F.struct("loc", "volt", "current", "k"),
                           F.struct(F.col("current").isNull(), -F.col("current"), F.col("k"))).alias("w"))
             .select("path", "serial", "site", "w.loc", "w.volt", "w.current"))
    docs = (watch(enrich_lots(watch(worst, "not_the_worst"), lots, require_lot9=True), "unmatched_lot")
            .join(probe_tools(cells), "path", "left")
            .join(keep, "path")
            .select(F.col("path").alias("src_path"), "serial", "site", "loc", "part_number", "lot9",
                    F.coalesce("tool", F.lit("No_Tool_data")).alias("tool"), "volt", "current",
                    F.col("mtime").alias("test_time")))
    return docs, bad


def sites_of_serials(docs: DataFrame) -> DataFrame:
    """One record per workbook and serial of the leakage documents, its sites in order.

    A probe sheet has 34 probes at most, so the list of sites stays short.
    """
    same = ["src_path", "serial", "part_number", "lot9", "tool", "test_time"]
    return (docs.groupBy(*same).agg(F.array_sort(F.collect_list(F.struct("site", "loc", "volt", "current"))).alias("sites"))
            .select(*same, excel_day("test_time").alias("excel_day"), "sites"))


def unreadable(files: DataFrame, cells: DataFrame, prefix: str = "IV_", ext: str = ".xlsm",
               sheet: str = PROBE_SHEET) -> DataFrame:
    """Probe workbooks that decoded to nothing or lack the wanted sheet."""
    probes = files.filter(F.col("name").startswith(prefix) & F.col("name").endswith(ext)
                          & ~F.col("name").startswith("~$") & ~F.col("path").contains("$")
                          & (F.col("length") > 0)).select("path")
    summary = cells.groupBy("path").agg(F.max(F.col("sheet") == sheet).alias("has_sheet"))
    return (probes.join(summary, "path", "left")
            .filter(~F.coalesce("has_sheet", F.lit(False)))
            .select("path", F.when(F.col("has_sheet").isNull(), F.lit("unreadable"))
                    .otherwise(F.lit("missing_sheet")).alias("reason")))


# ---- entry points ----------------------------------------------------------

def sheet_region_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of columns C:H from row 11 of the probe sheets."""
    return sheet_region(Tables(spark, base_dir).sheet_cells, PROBE_SHEET, 3, 8, 11)


def compact_blank_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renumbered non-blank columns of the probe region per file."""
    return drop_empty_columns(Tables(spark, base_dir).sheet_cells, PROBE_SHEET, PROBE_COLS,
                              (LABEL_ROW, DATA_ROW))


def layout_mismatch_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probe workbooks whose block width does not fit four-column probes."""
    return layout_mismatch(Tables(spark, base_dir).sheet_cells, PROBE_SHEET, PROBE_COLS,
                           (LABEL_ROW, DATA_ROW))


def detect_header_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header row of each sheet by expected names."""
    return detect_header(Tables(spark, base_dir).sheet_cells, ["item", "合格"], min_hits=1, top=30)


def latest_versioned_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest versioned THK sheet per workbook."""
    return latest_sheet(Tables(spark, base_dir).sheet_cells, "THK")


def resolve_macro_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The intended 'Macro' sheet per workbook."""
    return resolve_sheet(Tables(spark, base_dir).sheet_cells, "Macro")


def probe_label_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed probe labels on row 11 of the probe sheets."""
    cells = on_sheet(Tables(spark, base_dir).sheet_cells, PROBE_SHEET).filter(F.col("row") == LABEL_ROW)
    return cells.select("path", "col", probe_label("value").alias("p")).select("path", "col", "p.*")


def film_thickness_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows of the film thickness job."""
    return film_batch(Tables(spark, base_dir).sheet_cells)


def step_height_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """EA and LD result rows of the step-height job."""
    t = Tables(spark, base_dir)
    out, _ = step_height(t.sheet_cells, t.lot_master)
    return out


def iv_leakage_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst leakage current per serial and site of recent probe workbooks."""
    t = Tables(spark, base_dir)
    docs, _ = iv_leakage(t.source_files, t.sheet_cells, t.lot_master)
    return docs


def probe_serial_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leakage of each probed serial per workbook, all its sites together."""
    return sites_of_serials(iv_leakage_documents(spark, base_dir))


def probe_label_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probe labels of recent probe workbooks that the leakage job quarantines
    (one '_' but no '-' after it), by file and probe position."""
    t = Tables(spark, base_dir)
    _, bad = iv_leakage(t.source_files, t.sheet_cells, t.lot_master)
    return bad.select(F.col("path").alias("src_path"), F.col("k").alias("probe"), "label")


def step_height_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent step-height records rejected for a measure cell that is not a
    plain number (error cells included), with the failing fields."""
    t = Tables(spark, base_dir)
    _, rejects = step_height(t.sheet_cells, t.lot_master)
    return rejects.select(F.col("path").alias("src_path"), F.col("col").cast("int").alias("col"), "serial",
                          "test_time", "failed")


def film_sheet_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks the film thickness job skips because no THK sheet qualifies."""
    _, skipped = film_records(Tables(spark, base_dir).sheet_cells)
    return skipped


def unreadable_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probe workbooks that cannot be used."""
    t = Tables(spark, base_dir)
    return unreadable(t.source_files, t.sheet_cells)


# ---- reference SQL (DuckDB), stating the same results ------------------------

_MACRO_REGION = "(SELECT * FROM sheet_cells WHERE sheet = 'macro' AND col BETWEEN 3 AND 139 AND row IN (11, 214))"

SHEET_REGION_ROWS_SQL = """
SELECT path, row, [max(CASE WHEN col = 3 THEN value END), max(CASE WHEN col = 4 THEN value END),
                   max(CASE WHEN col = 5 THEN value END), max(CASE WHEN col = 6 THEN value END),
                   max(CASE WHEN col = 7 THEN value END), max(CASE WHEN col = 8 THEN value END)] AS vals
FROM sheet_cells WHERE sheet = 'macro' AND row >= 11 AND col BETWEEN 3 AND 8 GROUP BY path, row
"""

COMPACT_BLANK_COLUMNS_SQL = f"""
SELECT path, col, CAST(dense_rank() OVER (PARTITION BY path ORDER BY col) - 1 AS INTEGER) AS pos
FROM (SELECT DISTINCT path, col FROM {_MACRO_REGION})
"""

LAYOUT_MISMATCH_FILES_SQL = f"""
SELECT p.path, CAST(coalesce(w.width, 0) AS INTEGER) AS width
FROM (SELECT DISTINCT path FROM sheet_cells WHERE sheet = 'macro') p
LEFT JOIN (SELECT path, count(DISTINCT col) AS width FROM {_MACRO_REGION} GROUP BY path) w ON p.path = w.path
WHERE coalesce(w.width, 0) % 4 <> 0
"""

DETECT_HEADER_ROW_SQL = f"""
WITH hits AS (SELECT path, sheet, row, count(*) AS n FROM sheet_cells
              WHERE lower({_d.trim('value')}) IN ('item', '合格') AND row <= 30 GROUP BY path, sheet, row)
SELECT s.path, s.sheet, CAST(coalesce(min(h.row), 1) AS INTEGER) AS header_row
FROM (SELECT DISTINCT path, sheet FROM sheet_cells) s
LEFT JOIN hits h ON s.path = h.path AND s.sheet = h.sheet AND h.n >= 1 GROUP BY s.path, s.sheet
"""

_VERSION = (f"(CASE WHEN {_d.trim('sheet')} = 'THK' THEN 0 "
            f"WHEN regexp_full_match({_d.trim('sheet')}, 'THK *\\([0-9]+\\)') "
            f"THEN CAST(regexp_extract({_d.trim('sheet')}, '\\(([0-9]+)\\)', 1) AS INTEGER) END)")
LATEST_VERSIONED_SHEET_SQL = f"""
WITH s AS (SELECT DISTINCT path, sheet, sheet_idx, {_VERSION} AS version FROM sheet_cells)
SELECT path, arg_max(sheet, (version, sheet_idx)) AS sheet, max_by(sheet_idx, (version, sheet_idx)) AS sheet_idx,
       max(version) AS version
FROM s WHERE version IS NOT NULL GROUP BY path
"""

_NORM = f"lower(regexp_replace(sheet, '{_d.WS}+', '', 'g'))"
RESOLVE_SHEET_SQL = f"""
WITH s AS (SELECT DISTINCT path, sheet, sheet_idx,
                  CASE WHEN sheet = 'Macro' THEN 1 WHEN {_NORM} = 'macro' THEN 2
                       WHEN contains({_NORM}, 'macro') THEN 3 ELSE 4 END AS tier FROM sheet_cells)
SELECT path, arg_min(sheet, (tier, sheet_idx)) AS sheet, min_by(sheet_idx, (tier, sheet_idx)) AS sheet_idx,
       min(tier) AS tier FROM s GROUP BY path
"""

_LABEL = _d.trim("value")
PROBE_LABEL_FIELDS_SQL = f"""
WITH c AS (SELECT path, col, {_LABEL} AS label, string_split({_LABEL}, '_') AS parts
           FROM sheet_cells WHERE sheet = 'macro' AND row = 11)
SELECT path, col, label,
  CASE WHEN len(parts) <> 2 THEN label WHEN contains(parts[2], '-') THEN parts[1] END AS serial,
  CASE WHEN len(parts) <> 2 THEN '' WHEN contains(parts[2], '-') THEN split_part(parts[2], '-', 1) END AS site,
  CASE WHEN len(parts) <> 2 THEN '' WHEN contains(parts[2], '-')
       THEN substr(parts[2], strpos(parts[2], '-') + 1) END AS loc,
  (len(parts) <> 2 OR contains(parts[2], '-')) AS valid
FROM c
"""

UNREADABLE_FILES_SQL = """
SELECT f.path, CASE WHEN s.path IS NULL THEN 'unreadable' ELSE 'missing_sheet' END AS reason
FROM source_files f LEFT JOIN (SELECT path, bool_or(sheet = 'macro') AS has_sheet FROM sheet_cells GROUP BY path) s
  ON f.path = s.path
WHERE starts_with(f.name, 'IV_') AND ends_with(f.name, '.xlsm') AND NOT starts_with(f.name, '~$')
  AND NOT contains(f.path, '$') AND f.length > 0 AND NOT coalesce(s.has_sheet, false)
"""

_FILM = f"""
WITH v AS ({LATEST_VERSIONED_SHEET_SQL}),
c AS (SELECT s.*, contains(regexp_extract(s.path, '([^/]*)$', 1), 'MESA') AS mesa
      FROM sheet_cells s JOIN v ON s.path = v.path AND s.sheet = v.sheet AND s.sheet_idx = v.sheet_idx
      WHERE s.col >= 7 AND s.row BETWEEN 20 AND 26),
r AS (SELECT path, col, any_value(sheet) AS sheet, bool_or(mesa) AS mesa,
        max(CASE WHEN row = 20 THEN value END) AS time, max(CASE WHEN row = 21 THEN value END) AS part,
        max(CASE WHEN row = 22 THEN value END) AS serial, max(CASE WHEN row = 23 THEN value END) AS site,
        max(CASE WHEN row = 24 THEN value END) AS thickness,
        max(CASE WHEN row = 25 AND mesa THEN value END) AS ri,
        max(CASE WHEN (row = 25 AND NOT mesa) OR (row = 26 AND mesa) THEN value END) AS operator,
        bool_or(row = 20) AS has_time
      FROM c WHERE row <= 25 OR mesa GROUP BY path, col)
"""
FILM_THICKNESS_BATCH_SQL = _FILM + f"""
SELECT path AS src_path, CAST(col AS INTEGER) AS col, sheet, serial,
       CASE WHEN starts_with(part, 'QJ') THEN 'X' || part ELSE part END AS part_number, site,
       {_d.parse('time', _d.ISO, do_trim=False)} AS test_time, {_d.plain('thickness')} AS thickness,
       {_d.plain('ri')} AS refractive_index, operator
FROM r WHERE has_time AND {_d.parse('time', _d.ISO, do_trim=False)} >= TIMESTAMP '2026-12-02 00:00:00'
  AND {_d.plain('thickness')} IS NOT NULL AND (NOT mesa OR {_d.plain('ri')} IS NOT NULL)
"""

_STEP_MEASURES_SQL = ", ".join(
    f"max(CASE WHEN n = {n} THEN value END) AS {name}, bool_or(n = {n} AND kind = 'error') AS {name}_err"
    for n, name in STEP_FIELDS.items())
_STEP_BAD = " OR ".join(f"{_d.failed(m)} OR coalesce({m}_err, false)" for m in STEP_MEASURES)
_STEP_FAILED = ("list_filter([" + ", ".join(f"CASE WHEN {_d.failed(m)} OR coalesce({m}_err, false) THEN '{m}' END"
                                            for m in STEP_MEASURES) + "], lambda x: x IS NOT NULL)")
STEP_HEIGHT_DOCUMENTS_SQL = f"""
WITH d AS (SELECT * FROM sheet_cells WHERE sheet = 'data' AND col >= 3),
nr AS (SELECT path, row, dense_rank() OVER (PARTITION BY path ORDER BY row) AS n
       FROM (SELECT DISTINCT path, row FROM d WHERE row > 2)),
f AS (SELECT d.path, d.col, {_STEP_MEASURES_SQL}
      FROM d JOIN nr ON d.path = nr.path AND d.row = nr.row WHERE nr.n BETWEEN 10 AND 18 GROUP BY d.path, d.col),
h AS (SELECT path, col, string_split(value, chr(10)) AS h FROM d WHERE row = 2),
r AS (SELECT h.path, h.col, {_d.parse('h.h[1]', _d.ISO, do_trim=False)} AS test_time, {_d.trim('h.h[2]')} AS serial,
             h.h[3] AS wg_type, f.* EXCLUDE (path, col)
      FROM h LEFT JOIN f ON h.path = f.path AND h.col = f.col),
j AS (SELECT r.*, l.part_number FROM r JOIN lot_master l ON r.serial = l.serial
      WHERE r.test_time >= TIMESTAMP '2026-12-01 00:00:00' AND l.part_number IS NOT NULL),
k AS (SELECT * FROM j WHERE NOT ({_STEP_BAD})),
v AS (SELECT serial, test_time, 'EA' AS variant, part_number, wg_type, {_d.plain('Aa_EA')} AS aa, {_d.plain('Ah_EA')} AS ah,
             {_d.plain('Dh_EA')} AS dh, {_d.plain('V_EA_Max')} AS v_max,
             CASE WHEN verdict = '合格' THEN 'Passed' ELSE 'Fail' END AS status, CAST(col AS INTEGER) AS sort_number,
             path AS src_path FROM k
      UNION ALL
      SELECT serial, test_time, 'LD', part_number, wg_type, {_d.plain('Aa_LD')}, {_d.plain('Ah_LD')}, {_d.plain('Dh_LD')},
             {_d.plain('V_LD_Max')}, CASE WHEN verdict = '合格' THEN 'Passed' ELSE 'Fail' END, CAST(col AS INTEGER), path FROM k)
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY serial, test_time, variant
                                                        ORDER BY src_path DESC, sort_number DESC) AS rn FROM v)
WHERE rn = 1
"""

_FLOAT = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _float_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({_d.trim(x)}, {_FLOAT}) THEN TRY_CAST({_d.trim(x)} AS DOUBLE) END)"


IV_LEAKAGE_DOCUMENTS_SQL = f"""
WITH files AS (
  SELECT path, mtime FROM source_files
  WHERE ends_with(lower(name), '.xlsm') AND NOT starts_with(name, '$') AND NOT starts_with(name, '~$')
    AND NOT list_bool_or(list_transform(string_split(regexp_extract(substr(path, length(root) + 2), '^(.*)/[^/]*$', 1), '/'),
                                        lambda s: regexp_matches(s, '^[0-9]')))
    AND floor(date_diff('microsecond', mtime, TIMESTAMP '2027-01-01 00:00:00') / 86400000000.0) <= 10),
reg AS (SELECT c.* FROM sheet_cells c JOIN files f ON c.path = f.path
        WHERE c.sheet = 'macro' AND c.col BETWEEN 3 AND 139 AND c.row IN (11, 214)),
pos AS (SELECT path, col, dense_rank() OVER (PARTITION BY path ORDER BY col) - 1 AS pos
        FROM (SELECT DISTINCT path, col FROM reg)),
v AS (SELECT reg.*, pos.pos, pos.pos // 4 AS k, pos.pos % 4 AS off FROM reg JOIN pos USING (path, col)),
p AS (SELECT path, k, max(CASE WHEN row = 11 AND off = 0 THEN value END) AS label,
             {_float_sql("max(CASE WHEN row = 214 AND off = 0 THEN value END)")} AS volt,
             {_float_sql("max(CASE WHEN row = 214 AND off = 1 THEN value END)")} AS a,
             {_float_sql("max(CASE WHEN row = 214 AND off = 3 THEN value END)")} AS b,
             max(off) AS last_off
      FROM v GROUP BY path, k),
q AS (SELECT p.*, {_d.trim('label')} AS tl, string_split({_d.trim('label')}, '_') AS parts FROM p WHERE last_off = 3),
lab AS (SELECT path, k, volt,
               CASE WHEN a IS NULL THEN b WHEN b IS NULL THEN a ELSE greatest(a, b) END AS current,
               CASE WHEN len(parts) = 2 THEN parts[1] ELSE tl END AS serial,
               CASE WHEN len(parts) = 2 THEN split_part(parts[2], '-', 1) ELSE '' END AS site,
               CASE WHEN len(parts) = 2 THEN substr(parts[2], strpos(parts[2], '-') + 1) ELSE '' END AS loc
        FROM q WHERE len(parts) <> 2 OR contains(parts[2], '-')),
w AS (SELECT *, row_number() OVER (PARTITION BY path, serial, site ORDER BY current DESC NULLS LAST, k) AS rn FROM lab),
tool AS (SELECT path, max(split_part(value, '-', 1)) AS tool FROM sheet_cells
         WHERE sheet = 'macro' AND row = 4 AND col = 5 AND kind = 'text' GROUP BY path)
SELECT w.path AS src_path, w.serial, w.site, w.loc, l.part_number, l.lot9, coalesce(tool.tool, 'No_Tool_data') AS tool,
       w.volt, w.current, f.mtime AS test_time
FROM w JOIN lot_master l ON w.serial = l.serial JOIN files f ON w.path = f.path LEFT JOIN tool ON w.path = tool.path
WHERE w.rn = 1 AND l.part_number IS NOT NULL AND l.lot9 IS NOT NULL
"""

FILM_SHEET_MISSES_SQL = f"""
SELECT DISTINCT path, 'no matching sheet' AS reason FROM sheet_cells
WHERE path NOT IN (SELECT path FROM (SELECT DISTINCT path, sheet, {_VERSION} AS version FROM sheet_cells)
                   WHERE version IS NOT NULL)
"""

def _ctes_before(sql: str, marker: str) -> str:
    """The WITH clause of ``sql`` up to the CTE starting at ``marker``."""
    return sql[:sql.index(marker)].rstrip().rstrip(",")


STEP_HEIGHT_REJECTS_SQL = _ctes_before(STEP_HEIGHT_DOCUMENTS_SQL, "k AS (SELECT * FROM j") + f"""
SELECT path AS src_path, CAST(col AS INTEGER) AS col, serial, test_time, {_STEP_FAILED} AS failed
FROM j WHERE {_STEP_BAD}
"""

PROBE_SERIAL_DOCUMENTS_SQL = f"""
SELECT src_path, serial, part_number, lot9, tool, test_time, {_d.excel_day('test_time')} AS excel_day,
       list({{'site': site, 'loc': loc, 'volt': volt, 'current': current}} ORDER BY site) AS sites
FROM ({IV_LEAKAGE_DOCUMENTS_SQL}) GROUP BY ALL
"""

PROBE_LABEL_REJECTS_SQL = _ctes_before(IV_LEAKAGE_DOCUMENTS_SQL, "lab AS (") + """
SELECT path AS src_path, CAST(k AS INTEGER) AS probe, label FROM q
WHERE len(parts) = 2 AND NOT contains(parts[2], '-')
"""
