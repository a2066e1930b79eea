"""Test every job against its reference SQL query and on empty input."""

import inspect
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pytest

from postloom import plans
from postloom.cli import jobs
from postloom.plans.statements import load_query
from tests.support.results import to_multiset, get_physical_plan, run_sql

JOBS = jobs()
STATEMENTS = {
    file.stem: f"{file.parent.name}/{file.stem}"
    for file in sorted(Path(plans.__file__).parent.glob("*/*.sql"))
}


@pytest.fixture(scope="module")
def results(
    request, spark, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since a single job leaves most cores idle."""

    def run_job(name: str, input_dir: str, output_dir: Path) -> pa.Table:
        writes_output = "output_dir" in inspect.signature(JOBS[name]).parameters
        df = JOBS[name](spark, input_dir, *([str(output_dir)] if writes_output else []))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
        )
        return df.toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(6)
    futures = {}
    for name, data in ((case["name"], case["data"]) for case in cases):
        # Missing input should skip only the affected test, not every test using this fixture.
        with suppress(pytest.skip.Exception):
            job_dirs = request.getfixturevalue(data), tmp_path_factory.mktemp("out")
            futures[name, data] = pool.submit(run_job, name, *job_dirs)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_job_matches_reference_sql(request, results, data, name):
    expected = run_sql(load_query(STATEMENTS[name]), request.getfixturevalue(data))
    actual = results[name, data].result()

    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert _normalized_column_types(actual) == _normalized_column_types(expected)
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_empty_input_returns_no_rows(results, data, name):
    assert results[name, data].result().num_rows == 0


def _normalized_column_types(table: pa.Table) -> list[str]:
    """Return the column types as strings, with time zones stripped from timestamp types."""
    return [str(dtype).partition(", tz=")[0] for dtype in table.schema.types]
