"""Tests that jobs with reference SQL match it exactly on sample, edge-case and empty data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from labelgraph.cli import jobs
from tests.support import assert_rows_equal, computed_ahead, run_sql

JOBS = jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL_BY_JOB = {
    name: get_reference_sql(name) for name in JOBS if get_reference_sql(name)
}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["job"], params["data"]) for params in selected_params]
    with computed_ahead(
        cases, lambda job, data: JOBS[job](spark, folders[data]).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(results, folders, job, data):
    expected = run_sql(folders[data], REFERENCE_SQL_BY_JOB[job])
    result = results[job, data].result()
    assert result.column_names == expected.column_names
    assert_rows_equal(result, expected)
    assert expected.num_rows > 0 or data == "empty"
