"""Every job with a DuckDB check query returns the same rows as that query.

The check queries restate each job in DuckDB's SQL dialect over the same input tables, so
agreement tests both the logic and the Spark plan against a second engine.  The 'odd' tables
hold NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from compare import compare
from sitescope.plans import jobs
from sitescope.plans.check_queries import check_query, checked_queries
from sitescope.streaming import jobs as stream_jobs

CORE = ["target_selection", "audit_planning", "report_ingest", "report_rejects", "audit_missing", "scan_summary", "mode_averages"]


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("name", checked_queries())
def test_odd_tables(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    assert compare(job(name)(spark, data_dir), data_dir, check_query(name)) == []
