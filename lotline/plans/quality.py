"""Run report of all ingestion jobs: rows before and after every step that drops, splits or replaces rows.

The jobs themselves count their rows while they run (:mod:`lotline.operators.counting`),
so the report says what each job really did and no table is read a second time.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lotline.functions import SLASH_MARK_FORMATS
from lotline.operators.counting import COUNT_SCHEMA, UNCOUNTED, StageCounts, Uncounted
from lotline.plans import coating, epitaxy, facet, particle, scribe, sputter, workbooks
from lotline.plans.sputter import start_mark
from lotline.sources.tables import Tables

AS_OF = "2027-01-01 00:00:00"
#: Jobs that run side by side; small ones leave most of a cluster idle.
TOGETHER = 5


def job_outputs(t: Tables, as_of=AS_OF, watch: Callable[[str], Uncounted] = lambda job: UNCOUNTED) -> dict[str, DataFrame]:
    """What each ingestion job puts out in the run of ``as_of``; ``watch`` gives what counts a job's rows."""
    mark = lambda job, days, *formats: start_mark(t.job_marks, job, as_of, days, *formats)
    return {
        "bar_thickness": sputter.bar_thickness(t.sputter_rows, t.lot_master, mark("bar_thickness", 30), watch("bar_thickness"))[0],
        "afm_profile": sputter.afm_profile(t.afm_rows, t.lot_master, mark("afm_profile", 10), watch("afm_profile"))[0],
        "scribe_records": scribe.scribe_records(t.scribe_rows, t.lot_master, mark("scribe_records", 15, SLASH_MARK_FORMATS), watch("scribe_records"))[0],
        "facet_thickness": facet.thickness_batch(t.facet_rows, t.source_files, t.lot_master, as_of, watch=watch("facet_thickness")),
        "epitaxy_slots": epitaxy.slot_batch(t.epitaxy_rows, as_of, watch=watch("epitaxy_slots")),
        "coating_runs": coating.run_batch(t.coating_rows, t.material_rules, as_of, watch=watch("coating_runs")),
        "particle_monitor": particle.monitor_batch(t.particle_readings, watch=watch("particle_monitor")),
        "film_thickness": workbooks.film_batch(t.sheet_cells, as_of, watch=watch("film_thickness")),
        "step_height": workbooks.step_height(t.sheet_cells, t.lot_master, as_of, watch=watch("step_height"))[0],
        "iv_leakage": workbooks.iv_leakage(t.source_files, t.sheet_cells, t.lot_master, as_of, watch=watch("iv_leakage"))[0],
    }


def run_counts(t: Tables, as_of=AS_OF) -> list[StageCounts]:
    """Runs every job once without publishing anything, and returns what each has counted."""
    counts: dict[str, StageCounts] = {}

    def finish(output: DataFrame) -> None:
        output.write.format("noop").mode("overwrite").save()

    with ThreadPoolExecutor(TOGETHER) as pool:
        outputs = job_outputs(t, as_of, lambda job: counts.setdefault(job, StageCounts(job)))
        for done in [pool.submit(inheritable_thread_target(t.spark)(finish), x) for x in outputs.values()]:
            done.result()
    return list(counts.values())


def job_quality_report(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """The steps of each ingestion job in one run, in order, with the rows before and after each.

    The first step of a job is ``read``; the rows after its last one are those it publishes.
    """
    rows = [(x.job, str(as_of), k, *stage) for x in run_counts(Tables(spark, base_dir), as_of) for k, stage in enumerate(x.rows(), 1)]
    return spark.createDataFrame(rows, COUNT_SCHEMA)
