"""The week in which each program's share of missed weeks changed most, and the chance of such a change."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Random orders of a program's weeks that its change is compared with. The error of the
# chance stays below 0.02 in all but one of a million programs.
ORDERS = 20_000
# Gains closer than this are equal.
TIE = 1e-6
RESULT = "program string, change_week date, share_before double, share_after double, chance double"


def _fit(missed: np.ndarray, all_weeks: np.ndarray) -> np.ndarray:
    """Log likelihood of the missed weeks at their own share, 0 ln 0 being 0."""
    kept = all_weeks - missed
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(missed > 0, missed * np.log(missed / all_weeks), 0) + np.where(
            kept > 0, kept * np.log(kept / all_weeks), 0
        )


def split_gains(missed: np.ndarray, trainees: np.ndarray) -> np.ndarray:
    """Gain in likelihood of every split in two parts, for each row of weekly counts."""
    before, every = missed.cumsum(axis=1), trainees.cumsum(axis=1)
    all_missed, all_weeks = before[:, -1:], every[:, -1:]
    before, every = before[:, :-1], every[:, :-1]
    return _fit(before, every) + _fit(all_missed - before, all_weeks - every) - _fit(all_missed, all_weeks)


def _breaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for program, weeks in zip(batch["program"], batch["weeks"]):
            dates = [w["week_start"] for w in weeks]
            missed, trainees = (np.array([[w[c] for w in weeks]], dtype=float) for c in ("missed", "trainees"))
            gains = split_gains(missed, trainees)[0]
            if not len(gains):
                continue
            change = int(np.argmax(gains >= gains.max() - TIE)) + 1
            random = np.random.default_rng(zlib.crc32(repr(program).encode()))
            order = random.permuted(np.tile(np.arange(len(dates)), (ORDERS, 1)), axis=1)
            by_chance = split_gains(missed[0][order], trainees[0][order]).max(axis=1)
            found.append((
                program,
                dates[change],
                missed[0, :change].sum() / trainees[0, :change].sum(),
                missed[0, change:].sum() / trainees[0, change:].sum(),
                float((by_chance >= gains.max() - TIE).mean()),
            ))  # one row of the result
        yield pd.DataFrame(found, columns=["program", "change_week", "share_before", "share_after", "chance"])


def program_compliance_breaks(rates: DataFrame) -> DataFrame:
    """Per program, the split of its weeks that best explains its missed weeks as two shares.

    ``rates`` are ``program_weekly_compliance_rates``. ``chance`` is the share of all orders
    of the weeks that have a split at least as good: near 1, the change means nothing. It
    is estimated from random orders, the same in every run. Programs with one week are left out.
    """
    week = F.struct("week_start", (F.col("no_entry") + F.col("partial")).alias("missed"), "trainees")
    return (
        rates.filter("trainees > 0")
        .groupBy("program")
        .agg(F.array_sort(F.collect_list(week)).alias("weeks"))
        .mapInPandas(_breaks, RESULT)
    )
