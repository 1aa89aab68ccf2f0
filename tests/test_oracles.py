"""Each job with a DuckDB statement must return exactly the statement's rows."""

import os

import pytest
from oracle_compare import compare

from shift_audit import jobs
from shift_audit.oracles import ORACLE_SQL

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    ok, message = compare(getattr(jobs, name)(spark, data_dir), data_dir, ORACLE_SQL[name])
    assert ok, message
