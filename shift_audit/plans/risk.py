"""Who is likely to miss hours next week, judged from the log as it stands before the week.

The estimate is learned by replaying the log. For each of the last weeks, what was
known when it began is set against how the week turned out. Trainees are counted by
a few coarse features, and a logistic model is fitted to these counts, of which there
are a few thousand at any size of the log.

Hours arrive late, up to two months after the shift, so a recent week that looks missed
may yet be completed. Older weeks, replayed at each age, tell how often that happens,
and recent outcomes count as missed with that probability.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.calendar import ntz_literal, weeks_between
from shift_audit.operators.arrivals import date_arrivals
from shift_audit.plans.analytics import MICROS_PER_DAY, micros_between, roster_emails
from shift_audit.session import saved

# Weeks of the log that are read, and those before a week that describe a trainee.
HISTORY = 12
WINDOW = 6
# The latest of these, in which the number of dates counts; before them, complete weeks do.
RECENT = 2
# Weeks after which hours hardly arrive any more.
SETTLED = 8
MIN_DAYS = 5
# Number of values of each feature: complete weeks, recent dates in threes, dates logged ahead.
LEVELS = (WINDOW - RECENT + 1, 5, 3)


def _known(week: Column, at: Column) -> Column:
    """Dates of a week, up to five, that were logged before week number ``at`` began."""
    return F.size(F.filter(F.get("weeks", week), lambda known_from: known_from <= at))


def _features(at: Column) -> list[Column]:
    """What was known of a trainee when week number ``at`` began."""
    older = F.filter(F.sequence(at - WINDOW, at - RECENT - 1), lambda w: _known(w, at) >= MIN_DAYS)
    recent = F.aggregate(F.sequence(at - RECENT, at - 1), F.lit(0), lambda n, w: n + _known(w, at))
    return [
        F.size(older).alias("complete"),
        F.ceil(recent / 3).cast("int").alias("recent"),
        F.least(_known(at, at), F.lit(LEVELS[2] - 1)).alias("ahead"),
    ]


def _one_hot(features: np.ndarray) -> np.ndarray:
    columns = [np.eye(levels)[features[:, k]] for k, levels in enumerate(LEVELS)]
    return np.concatenate([*columns, np.ones((len(features), 1))], axis=1)


def _fit_logistic(x: np.ndarray, missed: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression on counted rows, by Newton's method."""
    weights, ridge = np.zeros(x.shape[1]), np.ones(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (count * (missed - p)) - ridge * weights
        weights += np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
    return weights


def missing_hours_risk(shifts: DataFrame, roster: DataFrame, week_start: date) -> DataFrame:
    """(email, risk) of every current trainee: the chance that the week is missed or under-logged.

    Only entries logged before the week begins are read, so later ones change nothing.
    Trainees who never logged are judged like others without recent hours. Without
    any trainee there are no rows.
    """
    first = week_start - timedelta(weeks=HISTORY)
    weeks = weeks_between(first, week_start)
    # Number of the first week that began after an entry was logged.
    known_from = F.floor(micros_between(ntz_literal(first), "logged_ts") / (7 * MICROS_PER_DAY)).cast("int") + 1
    logged = shifts.filter(F.col("logged_ts") < ntz_literal(week_start))
    week_number = (F.datediff("week_start", F.lit(first)) / 7).cast("int")
    entry = F.struct(week_number.alias("key"), F.col("arrivals").alias("value"))
    histories = (
        date_arrivals(logged, weeks, known_from, MIN_DAYS)
        .groupBy("email")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("by_week"))
    )
    nothing = F.array().cast("array<int>")
    by_number = F.transform(
        F.sequence(F.lit(0), F.lit(HISTORY)), lambda w: F.coalesce(F.try_element_at("by_week", w), nothing)
    )
    people = saved(
        roster_emails(roster).join(histories, "email", "left").select("email", by_number.alias("weeks")),
        "trainee-histories",
    )

    still_missed = _still_missed(people)
    at = F.col("at")
    replay = people.withColumn("at", F.explode(F.array(*[F.lit(w) for w in range(WINDOW, HISTORY)])))
    cells = replay.groupBy(*_features(at), "at", _known(at, F.lit(HISTORY)).alias("dates")).count().collect()
    if not cells:
        return people.select("email", F.lit(None).cast("double").alias("risk"))
    table = np.array([tuple(c) for c in cells])
    age = np.minimum(HISTORY - table[:, 3], SETTLED)
    missed = still_missed[age, table[:, 4]]
    weights = _fit_logistic(_one_hot(table[:, :3]), missed, table[:, 5])

    score, start = F.lit(float(weights[-1])), 0
    for feature, levels in zip(_features(F.lit(HISTORY)), LEVELS):
        steps = F.array(*[F.lit(float(w)) for w in weights[start : start + levels]])
        score, start = score + F.get(steps, feature), start + levels
    return people.select("email", (1 / (1 + F.exp(-score))).alias("risk"))


def _still_missed(people: DataFrame) -> np.ndarray:
    """Chance that a week with so many dates known at some age stays incomplete, by age and dates."""
    settled = range(HISTORY - SETTLED + 1)
    ages = F.explode(F.array(*[F.lit(a) for a in range(1, SETTLED + 1)]))
    week = F.col("week")
    counts = (
        people.withColumn("week", F.explode(F.array(*[F.lit(w) for w in settled])))
        .withColumn("age", ages)
        .groupBy("age", _known(week, week + F.col("age")).alias("dates"))
        .agg(F.count_if(_known(week, F.lit(HISTORY)) < MIN_DAYS), F.count("*"))
        .collect()
    )
    chance = np.ones((SETTLED + 1, MIN_DAYS + 1))
    for age, dates, missed, every in counts:
        chance[age, dates] = (missed + 1) / (every + 1)
    chance[:, MIN_DAYS] = 0
    return chance
