"""The run report counts what the jobs really do."""

from __future__ import annotations

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lotline.operators.counting import StageCounts
from lotline.plans.quality import job_outputs, job_quality_report
from lotline.sources.tables import Tables

INPUTS = {"bar_thickness": "sputter_rows", "afm_profile": "afm_rows", "scribe_records": "scribe_rows", "facet_thickness": "facet_rows",
          "epitaxy_slots": "epitaxy_rows", "coating_runs": "coating_rows", "particle_monitor": "particle_readings"}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_report_adds_up(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    rows = sorted(job_quality_report(spark, t.base_dir).collect(), key=lambda x: (x.job, x.step))
    report = {job: list(steps) for job, steps in groupby(rows, lambda x: x.job)}
    outputs = job_outputs(t)
    assert set(report) == set(outputs)
    for job, steps in report.items():
        assert steps[0].stage == "read" and len({x.stage for x in steps}) == len(steps)
        assert [x.rows_in for x in steps[1:]] == [x.rows_out for x in steps[:-1]], job
        assert all(x.rows_out <= x.rows_in or x.stage.startswith("split") for x in steps), job
        assert steps[-1].rows_out == outputs[job].count(), job
        if job in INPUTS:
            assert steps[0].rows_out == getattr(t, INPUTS[job]).count(), job


def test_counts_where_a_join_has_an_empty_side(spark):
    watch = StageCounts("job")
    rows = watch(spark.range(100).repartition(3), "read")
    left = watch(rows.filter(F.rand(1) > 2), "dropped").join(spark.range(50).repartition(2).filter(F.rand(2) < 2), "id")
    watch(left, "unmatched").write.format("noop").mode("overwrite").save()
    assert watch.rows() == [("read", 100, 100), ("dropped", 100, 0), ("unmatched", 0, 0)]
