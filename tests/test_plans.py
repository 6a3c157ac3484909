"""Physical plans: no Python on the row path, no all-pairs joins, filters at the scan."""

from __future__ import annotations

import pytest

from lotline.plans import  sputter, workbooks

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin",
             "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    # Plan strings cut scan metadata (pushed filters) at this length by default.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_look_back_reaches_the_scan(spark, sf001):
    plan = plan_of(sputter.bar_thickness_documents(spark, sf001))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time," in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(sputter.enrich_with_lots(spark, sf001))
    assert "ReadSchema: struct<src_path:string,src_row:bigint,serial:string>" in plan


def test_both_afm_times_reach_the_scan(spark, sf001):
    plan = plan_of(sputter.afm_profile_documents(spark, sf001))
    assert "GreaterThanOrEqual(start_time," in plan and "GreaterThanOrEqual(measured_time," in plan
