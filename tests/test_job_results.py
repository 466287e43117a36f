"""Compare every job with an exact result to its reference SQL or the sequential registry."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from fleetdeed.plans import sql
from fleetdeed.plans.catalog import JOBS
from tests import expected
from tests.support import assert_same_rows, project_rows, collect_rows

JOBS_WITH_SQL = [
    name for name in JOBS if Path(sql.__file__).with_name(f"{name}.sql").exists()
]
COMMAND_JOBS = [
    "apply_commands",
    "add_update_records",
    "expire_records",
    "decide_transfers",
    "registry_after_commands",
    "guard_metadata",
    "transfer_audit_trail",
    "registry_change_feed",
    "ownership_history",
    "rerun_until_stable",
    "refresh_lookup_table",
]
SHEET_JOBS = ["batch_add_update", "rerun_add_update", "annotate_rows", "write_tally"]

command_results = cache(expected.command_results)
sheet_results = cache(expected.sheet_results)


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected job's columns and rows, keyed by job name.

    A small job leaves most cores idle, so several run concurrently.
    """
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_job(name: str) -> tuple[list[str], list[dict]]:
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", COMMAND_JOBS + SHEET_JOBS)
def test_job_matches_sequential_registry(results, data_dir, name):
    columns, rows = results[name].result()
    get_expected = command_results if name in COMMAND_JOBS else sheet_results
    assert_same_rows(rows, project_rows(get_expected(data_dir)[name], columns))
