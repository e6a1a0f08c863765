"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

from importlib.resources import files

import pytest

from sparkcurves.cli import available_jobs
from tests.support.frames import assert_rows_equal, run_sql

STATEMENTS = {
    path.stem: path for path in (files("sparkcurves.plans") / "sql").iterdir()
}


@pytest.mark.parametrize("tables", ["data_dir", "sample_dir"])
@pytest.mark.parametrize("job", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(STATEMENTS[job].read_text(), input_dir)
    assert_rows_equal(available_jobs()[job](spark, input_dir), expected, rtol=1e-9)
