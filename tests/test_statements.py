"""Test that each job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from skytally.jobs import discover_jobs
from skytally.operators.joins import BROADCAST_ROWS_SETTING
from skytally.session import RECOMMENDED_SETTINGS
from skytally.statements import get_job_sql
from tests.support import (
    SMALL_PARTITION_SETTINGS,
    assert_matches_sql,
    get_physical_plan,
)

JOBS_WITH_SQL = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}

# Session settings for each test dataset. The messy dataset exercises the large-table code paths,
# in a time zone with daylight saving transitions on some of the dates in the data.
SETTINGS_BY_DATASET = {
    "sample": RECOMMENDED_SETTINGS,
    "messy": {
        **SMALL_PARTITION_SETTINGS,
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {},
}


def compare(spark, job, folder: str, settings: dict[str, str]) -> None:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = job(session, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, get_job_sql(job), folder)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    folders = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in selected
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (job, dataset): pool.submit(
            compare, spark, job, folders[dataset], SETTINGS_BY_DATASET[dataset]
        )
        for job, dataset in ((case["job"], case["tables"]) for case in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS_BY_DATASET)
@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
