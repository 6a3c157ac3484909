"""Lot lookups and rule-based classification.

The lot lookup was one database round trip per row; here it is a single
equi-join. The lot master is a dimension that grows with the fab, so no
broadcast is forced: Spark broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks at runtime) and falls
back to a sort-merge join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import trim_ws


def enrich_lots(df: DataFrame, lots: DataFrame, on: str = "serial",
                require_lot9: bool = False, keep=("part_number", "lot9")) -> DataFrame:
    """Inner-join part number and nine-character lot by serial.

    Rows whose serial the lot master misses, or whose part number is NULL,
    drop; with ``require_lot9`` a NULL lot drops as well.
    """
    dim = lots.select(F.col("serial").alias(on), *keep)
    out = df.join(dim, on, "inner").filter(F.col("part_number").isNotNull())
    if require_lot9:
        out = out.filter(F.col("lot9").isNotNull())
    return out


def lookup_part(df: DataFrame, lots: DataFrame, on: str = "serial") -> DataFrame:
    """Left-join the part number; NULL when the serial is unknown."""
    return df.join(lots.select(F.col("serial").alias(on), "part_number"), on, "left")


def unmatched_lots(df: DataFrame, lots: DataFrame, on: str = "serial") -> DataFrame:
    """Rows whose serial the lot master does not know."""
    return df.join(lots.select(F.col("serial").alias(on)), on, "left_anti")


def filter_ids(lots: DataFrame, prefixes=None, exclude_part: str | None = "NA-PART") -> DataFrame:
    """Keep serials with a wanted prefix and drop a placeholder part number.

    A NULL part number is kept; the placeholder is compared after trimming.
    """
    out = lots
    if prefixes:
        cond = None
        for p in prefixes:
            c = F.col("serial").startswith(p)
            cond = c if cond is None else cond | c
        out = out.filter(cond)
    if exclude_part is not None:
        out = out.filter(F.col("part_number").isNull() | (trim_ws("part_number") != exclude_part))
    return out


def classify_material(df: DataFrame, rules: DataFrame, material_col: str = "material") -> DataFrame:
    """Part, chip and assembly numbers from the first matching material rule.

    The rule with the smallest priority whose pattern occurs in the material text
    wins. Each different text is cut into its substrings of the patterns' lengths,
    which meet the patterns in an equi-join, so any number of rules works. Rows
    whose material matches no rule, or is NULL, drop.
    """
    fields = ["priority", "part_number", "chip_number", "assembly_number"]
    lengths = [r[0] for r in rules.select(F.length("pattern")).where("pattern is not null").distinct().collect()]
    material = F.col("_material")

    def substrings(size):
        starts = F.sequence(F.lit(1), F.greatest(F.length(material) - size + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.substr(material, at, size))

    pieces = F.array_distinct(F.flatten(F.transform(F.array(*map(F.lit, lengths)).cast("array<int>"), substrings)))
    texts = df.select(F.col(material_col).alias("_material")).where("_material is not null").distinct()
    hits = texts.select("_material", F.explode(pieces).alias("pattern")).join(rules.select("pattern", *fields), "pattern")
    first = hits.groupBy("_material").agg(F.min_by(F.struct(*fields), F.struct("priority", "pattern")).alias("_rule"))
    found = df.join(first, F.col(material_col) == material).withColumns({k: F.col(f"_rule.{k}") for k in fields})
    return found.drop("_rule", "_material")


def attach_cells(df: DataFrame, cells: DataFrame, refs: dict, on: str = "path") -> DataFrame:
    """Copy fixed cells (such as the tool id in E4) onto every record of a file.

    ``refs`` maps an output name to (sheet, row, col). One conditional aggregate
    per file, then a left join on the path.
    """
    aggs = []
    for name, (sheet, row, col) in refs.items():
        hit = (F.col("sheet") == sheet) & (F.col("row") == row) & (F.col("col") == col)
        aggs.append(F.max(F.when(hit, F.struct("value", "kind"))).alias(name))
    conds = None
    for sheet, row, col in refs.values():
        c = (F.col("sheet") == sheet) & (F.col("row") == row) & (F.col("col") == col)
        conds = c if conds is None else conds | c
    fixed = cells.filter(conds).groupBy(F.col("path").alias(on)).agg(*aggs)
    return df.join(fixed, on, "left")
