"""Many measurement results in a few large XML files, and the way back to rows.

A result is one ``<Result>`` element with its time, its text fields and its measures.
Text stands in quotes, with codes for line breaks, tabs and backslashes, because XML
readers change them otherwise. A NULL field has no element. Characters that XML
forbids are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_FIELDS = ("serial", "part_number", "lot9", "operator")

_TAGS = {"rootTag": "Results", "rowTag": "Result"}
_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_FORBIDDEN = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
#: The backslash comes first when writing and last when reading.
_CODES = {"\\": "\\s", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
_MEASURES = "array<struct<_name: string, _value: double>>"
_SCHEMA = f"_job string, _time string, {', '.join(f'{c} string' for c in TEXT_FIELDS)}, measure {_MEASURES}"


def _quoted(name: str) -> Column:
    text = F.regexp_replace(name, _FORBIDDEN, "")
    for sign, code in _CODES.items():
        text = F.replace(text, F.lit(sign), F.lit(code))
    return F.concat(F.lit('"'), text, F.lit('"'))


def _unquoted(name: str) -> Column:
    text = F.regexp_extract(name, '(?s)"(.*)"', 1)
    for sign, code in reversed(_CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def archived_results(results: DataFrame, job: str, time_col: str, measures) -> DataFrame:
    """The results of one job in the archive's form; ``measures`` names its numeric columns."""
    values = F.array(*[F.struct(F.lit(m).alias("_name"), F.col(m).cast("double").alias("_value")) for m in measures])
    return results.select(F.lit(job).alias("_job"), F.date_format(time_col, _TIME).alias("_time"),
                          *[_quoted(c).alias(c) for c in TEXT_FIELDS], values.cast(_MEASURES).alias("measure"))


def write_archive(results: DataFrame, path: str) -> None:
    """Add results to the archive at ``path``, which may be any address that Spark can write.

    Rows are dealt to files of even size: small partitions share a file, large ones are split.
    """
    results.hint("rebalance").write.format("xml").options(**_TAGS).mode("append").save(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived result and measure: ``job``, ``serial``, ``test_time``, ``name``,
    ``part_number``, ``lot9``, ``operator`` and ``value``. A damaged file stops the job."""
    rows = spark.read.format("xml").options(**_TAGS, mode="FAILFAST").schema(_SCHEMA).load(path)
    part, lot9, operator = (_unquoted(c).alias(c) for c in TEXT_FIELDS[1:])
    return rows.select("*", F.explode("measure").alias("m")).select(
        F.col("_job").alias("job"), _unquoted("serial").alias("serial"),
        F.to_timestamp_ntz("_time", F.lit(_TIME)).alias("test_time"), F.col("m._name").alias("name"),
        part, lot9, operator, F.col("m._value").alias("value"))
