"""The lot master: serial -> part number and nine-character lot.

The lot lookup used to be one database query per record; here the dimension
is read once, from Parquet or over JDBC (partitioned reads when a numeric
column is given), and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOT_COLUMNS = ("serial", "part_number", "lot9")


def lot_master(spark: SparkSession, path: str | None = None, jdbc_url: str | None = None,
               table: str | None = None, properties: dict | None = None,
               partition_column: str | None = None, bounds: tuple[int, int] | None = None,
               partitions: int = 8) -> DataFrame:
    """Load the lot dimension with one row per serial.

    Give ``path`` for a Parquet table, or ``jdbc_url`` and ``table`` for a
    database table. Rows without a serial are dropped; if the source repeats
    a serial, the smallest (part_number, lot9) is kept so the join stays
    many-to-one.
    """
    if path is not None:
        df = spark.read.parquet(path)
    elif jdbc_url is not None and table is not None:
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("dbtable", table)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        if partition_column and bounds:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                      .option("upperBound", bounds[1]).option("numPartitions", partitions))
        df = reader.load()
    else:
        raise ValueError("give a Parquet path, or a JDBC url and table")
    return (df.select(*LOT_COLUMNS).filter(F.col("serial").isNotNull())
            .groupBy("serial").agg(F.min(F.struct("part_number", "lot9")).alias("v"))
            .select("serial", "v.part_number", "v.lot9"))
