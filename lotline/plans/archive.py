"""The whole history of the document jobs as a few large XML files.

The daily jobs publish one small document per result since their saved mark. An
archive holds every result instead, for a new consumer or after a loss, and leaves
the marks as they are. It can be loaded back as one table of measures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lotline.operators.validate import reject_reason
from lotline.plans.scribe import scribe_documents_sql, scribe_records
from lotline.plans.serials import SCRIBE_NUMBERS
from lotline.plans.sputter import AFM, THK, afm_profile, afm_profile_sql, bar_thickness, bar_thickness_sql
from lotline.sinks.archive import archived_results, read_archive, write_archive
from lotline.sinks.state import append_new_rows
from lotline.sources.tables import Tables, work_dir

#: Earlier than any result.
BEGINNING = "0001-01-01 00:00:00"


def archive_results(t: Tables, path: str) -> None:
    """Write all results of three jobs to ``results`` below ``path``, and rejected rows to ``rejects``.

    ``path`` should be new: a second run adds its results once more.
    """
    thickness, bad_thickness = bar_thickness(t.sputter_rows, t.lot_master, None)
    profiles, bad_profiles = afm_profile(t.afm_rows, t.lot_master, BEGINNING)
    scribed, bad_scribed, _ = scribe_records(t.scribe_rows, t.lot_master, BEGINNING)
    write_archive(reduce(DataFrame.unionByName, [
        archived_results(thickness, "bar_thickness_documents", "start_time", THK),
        archived_results(profiles, "afm_profile_documents", "start_time", AFM),
        archived_results(scribed, "scribe_documents", "test_time", SCRIBE_NUMBERS)]), f"{path}/results")
    rejects = reduce(DataFrame.unionByName, [
        bad_thickness.select(*reject_reason("sputter")), bad_profiles.select(*reject_reason("afm")),
        bad_scribed.select(*reject_reason("scribe", "record_no"))])
    append_new_rows(rejects, f"{path}/rejects", rejects.columns)


def result_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive three jobs' results as XML, then load the measures from these files."""
    path = work_dir(spark, "result_archive")
    archive_results(Tables(spark, base_dir), path)
    return read_archive(spark, f"{path}/results")


# ---- reference SQL (DuckDB), stating the same result without an archive ------

def _measures_sql(job: str, documents: str, time_col: str, measures) -> str:
    def clean(c: str) -> str:
        return rf"regexp_replace({c}, '[^\t\n\r\x{{20}}-\x{{D7FF}}\x{{E000}}-\x{{FFFD}}\x{{10000}}-\x{{10FFFF}}]', '', 'g') AS {c}"

    names = ", ".join(f"'{m}'" for m in measures)
    return (f"SELECT '{job}' AS job, {clean('serial')}, {time_col} AS test_time, unnest([{names}]) AS name, {clean('part_number')}, "
            f"{clean('lot9')}, {clean('operator')}, unnest([{', '.join(measures)}]) AS value FROM ({documents}) AS {job}")


_SINCE = f"TIMESTAMP '{BEGINNING}'"
RESULT_ARCHIVE_SQL = " UNION ALL ".join([
    _measures_sql("bar_thickness_documents", bar_thickness_sql(_SINCE), "start_time", THK),
    _measures_sql("afm_profile_documents", afm_profile_sql(_SINCE), "start_time", AFM),
    _measures_sql("scribe_documents", scribe_documents_sql(_SINCE), "test_time", SCRIBE_NUMBERS)])
