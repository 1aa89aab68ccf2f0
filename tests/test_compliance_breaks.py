"""Changes in missed weeks against all orders of a few weeks (made-up counts)."""

import itertools
from datetime import date, timedelta

import numpy as np
import pytest

from shift_audit.plans.compliance_breaks import program_compliance_breaks, split_gains


def test_chance_is_that_of_all_orders(spark):
    counts = {"A": [1, 1, 2, 8, 9, 8], "B": [3, 5, 4, 5, 3, 4], "same": [2] * 6, None: [0, 0, 0, 0, 10, 10], "one": [4]}
    first = date(2024, 9, 29)
    rows = [
        (p, first + timedelta(weeks=k), 10, m, 0) for p, missed in counts.items() for k, m in enumerate(missed)
    ]
    schema = "program string, week_start date, trainees long, no_entry long, partial long"
    found = {r.program: r for r in program_compliance_breaks(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == set(counts) - {"one"}
    for program, missed in list(counts.items())[:-1]:
        orders = np.array(list(itertools.permutations(missed)), dtype=float)
        gains = split_gains(orders, np.full(orders.shape, 10.0)).max(axis=1)
        exact = (gains >= gains[0] - 1e-6).mean()
        assert found[program].chance == pytest.approx(exact, abs=0.02)
    assert found["same"].chance == 1 and found["same"].change_week == first + timedelta(weeks=1)
    assert (found["A"].change_week, found["A"].share_before) == (first + timedelta(weeks=3), 4 / 30)
    assert (found[None].share_before, found[None].share_after) == (0.0, 1.0)
