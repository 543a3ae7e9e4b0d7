"""Compare job output row by row with the reference SQL, for every job that has a reference query."""

import pytest

from tests.support import assert_matches_sql
from tillhouse import plain_sql
from tillhouse.cli import all_jobs

JOBS_WITH_REFERENCE_SQL = [
    name for name in all_jobs() if name in plain_sql.statements()
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_job_output_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(all_jobs()[name](spark, data_dir), data_dir, name)
