"""Counting the rows of a job while it runs, in the same pass over its data.

Jobs mark the places where rows are dropped, split or replaced: ``watch(df, "too_old")``
stands after the rule of that name. By default nothing is counted. With
:class:`StageCounts` every such place counts the rows that pass it, and the numbers are
there once the job has written its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COUNT_SCHEMA = "job string, run string, step int, stage string, rows_in bigint, rows_out bigint"


class Uncounted:
    """Leaves a job as it is."""

    def __call__(self, df: DataFrame, stage: str) -> DataFrame:
        """Marks the rows left after ``stage``."""
        return df

    def labels(self, df: DataFrame, column: str, stages: Sequence[str]) -> DataFrame:
        """Marks rows whose ``column`` names the rule that drops them; ``stages`` lists the rules in order."""
        return df


UNCOUNTED = Uncounted()


class StageCounts(Uncounted):
    """Counts the rows of one job. A place without a count so far has none in the table."""

    def __init__(self, job: str) -> None:
        self.job = job
        self._seen: list[tuple[Sequence[str], Observation, DataFrame]] = []

    def __call__(self, df: DataFrame, stage: str) -> DataFrame:
        return self._watch(df, (stage,), [])

    def labels(self, df: DataFrame, column: str, stages: Sequence[str]) -> DataFrame:
        return self._watch(df, stages, [F.count_if(F.col(column) == x).alias(x) for x in stages])

    def _watch(self, df: DataFrame, stages: Sequence[str], numbers: list[Column]) -> DataFrame:
        seen, numbers = Observation(), [F.count(F.lit(1)).alias("all"), *numbers]
        self._seen.append((stages, seen, df.agg(*numbers)))
        return df.observe(seen, *numbers)

    def rows(self) -> list[tuple[str, int, int]]:
        """Each stage in order, with the rows before and after it; call it after the job's output is written.

        Once one side of a join turns out to be empty, Spark leaves out what only fed the
        other side. Only such stages are counted by themselves.
        """
        found: list[tuple[str, int, int]] = []
        for stages, seen, count in self._seen:
            try:
                numbers = seen.get
            except Py4JJavaError:
                numbers = count.first().asDict()
            left = numbers["all"]
            for stage in stages:
                before = found[-1][2] if found else left
                left = left - numbers[stage] if stage in numbers else left
                found.append((stage, before, left))
        return found

    def table(self, spark: SparkSession, run: str) -> DataFrame:
        """The counts as rows of (job, run, step, stage, rows_in, rows_out)."""
        return spark.createDataFrame([(self.job, run, k, *x) for k, x in enumerate(self.rows(), 1)], COUNT_SCHEMA)

