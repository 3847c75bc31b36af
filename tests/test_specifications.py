"""Check that every job with a SQL specification matches it exactly on sample, edge-case and empty sources."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from anchorline.catalog import get_all_jobs
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.study import LOOKBACK
from anchorline.specs import has_specification
from tests.comparison import assert_meets_specification

JOBS_WITH_SPEC = {
    name: job for name, job in get_all_jobs().items() if has_specification(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons concurrently, since query planning dominates runtime on small tables.

    Feature statistics jobs run serially against one target per source folder, so they can reuse its cases table.
    """
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_meets_its_sql"
    ]
    parallel_pool = ThreadPoolExecutor(5)
    serial_pool = ThreadPoolExecutor(1)
    target_root = tmp_path_factory.mktemp("targets")

    def submit_comparison(name, folder):
        comparison = (
            assert_meets_specification,
            spark,
            JOBS_WITH_SPEC[name],
            request.getfixturevalue(folder),
        )
        if JOBS_WITH_SPEC[name].__module__ == "anchorline.analyses.features":
            return serial_pool.submit(*comparison, target=str(target_root / folder))
        return parallel_pool.submit(*comparison)

    yield {
        (case["name"], case["folder"]): submit_comparison(**case) for case in selected
    }
    for pool in (parallel_pool, serial_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_job_meets_its_sql(comparisons, name, folder):
    comparisons[name, folder].result()


def test_edge_case_sources_exercise_both_join_and_sweep_paths(spark, awkward):
    anchors, _ = load_study_inputs(spark, awkward)
    for key in ("subject_id", "stay_id"):
        assert anchors.crowd([key], LOOKBACK).others.count() > 30
