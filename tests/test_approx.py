"""Approximate dashboards stay within 5% of exact values computed by DuckDB."""

import os

from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from shift_audit import jobs
from shift_audit.plans.lag_sketches import lag_quantile, read_lag_sketches, store_lag_sketches

WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _strip(c):
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def _exact(data_dir, sql):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW shift_log AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'shift_log.parquet')}')")
    return {tuple(r[:2]): r[2:] for r in con.sql(sql).fetchall()}


def _close(a, b, rel=0.05):
    return abs(a - b) <= rel * abs(b) + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_trainees_per_program_week(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    exact = _exact(
        data_dir,
        f"""SELECT {_strip('program')}, CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER),
                   count(DISTINCT lower({_strip('email')})), count(*)
            FROM shift_log WHERE start_ts IS NOT NULL AND email IS NOT NULL GROUP BY 1, 2""",
    )
    got = {(r.program, r.week_start): (r.trainees_estimate, r.shifts) for r in jobs.approx_trainees_per_program_week(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, (est, shifts) in got.items():
        assert shifts == exact[k][1]
        assert _close(est, exact[k][0])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_logging_lag_quantiles(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    lag = "(epoch_us(logged_ts) - epoch_us(end_ts)) / 3600000000.0"
    exact = _exact(
        data_dir,
        f"""SELECT {_strip('program')}, CAST(date_trunc('month', end_ts) AS DATE), count(*),
                   quantile_disc({lag}, 0.5), quantile_disc({lag}, 0.9)
            FROM shift_log WHERE end_ts IS NOT NULL GROUP BY 1, 2""",
    )
    got = {(r.program, r.month_start): r for r in jobs.approx_logging_lag_quantiles(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, r in got.items():
        shifts, p50, p90 = exact[k]
        assert r.shifts == shifts
        assert _close(r.lag_p50_hours, p50) and _close(r.lag_p90_hours, p90)


def test_quantiles_of_any_period_from_stored_sketches(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    shifts = spark.read.parquet(os.path.join(data_dir, "shift_log.parquet"))
    early = F.col("end_ts") < F.lit("2024-11-17").cast("timestamp_ntz")
    for part in (shifts.filter(early), shifts.filter(~early), shifts.filter(early)):  # one part comes again
        store_lag_sketches(part, scratch_dir)
    lag = "(epoch_us(logged_ts) - epoch_us(end_ts)) / 3600000000.0"
    for first, last in ((date(2024, 10, 6), date(2024, 10, 6)), (date(2024, 10, 27), date(2024, 12, 1))):
        sketches = read_lag_sketches(spark, scratch_dir, first, last)
        exact = _exact(
            data_dir,
            f"""SELECT {_strip('program')}, count(*), quantile_disc({lag}, 0.5), quantile_disc({lag}, 0.9) FROM shift_log
                WHERE end_ts >= DATE '{first}' AND end_ts < DATE '{last}' + INTERVAL 7 DAY GROUP BY 1""",
        )
        for place, share in enumerate((0.5, 0.9)):
            got = {(r.program, r.shifts): r.lag_hours for r in lag_quantile(sketches, ["program"], share).collect()}
            assert got.keys() == exact.keys()
            assert all(_close(got[k], exact[k][place], 0.021) for k in exact)
