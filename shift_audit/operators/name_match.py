"""Match people who log shifts to roster trainees by name and program.

For people whose email and provider number the roster does not know. Names alone
coincide often, so each person in the log is described by two counts: how many
roster trainees of the same name are in the same program, and how many elsewhere. A
mixture model, fitted to how often each pair of counts occurs, tells apart true
matches from coincidences and so gives the chance that a match is right. Trainees are
counted by name, not paired, so common names cost no more than rare ones.
"""

from __future__ import annotations

from math import factorial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.text import WHITE_SPACE_CLASS, email_key, strip
from shift_audit.session import saved

# Less certain matches are left out.
LEAST_PROBABILITY = 0.9
# Larger counts are taken as this many.
MOST_NAMESAKES = 12


def name_key(name: Column) -> Column:
    """Words of a name in order of the alphabet, lower-cased.

    The same for "Last, First", "First Last" and "Last, First, MD": what follows a
    second comma is a suffix.
    """
    words = F.split(F.lower(F.substring_index(name, ",", 2)), rf"(,|{WHITE_SPACE_CLASS})+")
    return F.array_join(F.array_sort(F.filter(words, lambda w: w != "")), " ")


def _chances(counts: dict[tuple[int, int], int]) -> dict[tuple[int, int], tuple[float, float]]:
    """Chance that a person is one of the namesakes in the program, or one elsewhere, for each pair of counts.

    Fitted by expectation maximisation. A person is on the roster in the same program, on
    it in another one, or not on it; further namesakes are coincidences, whose numbers
    follow a Poisson distribution.
    """
    inside, outside = np.array(list(counts)).T
    people = np.array(list(counts.values()), dtype=float)
    share, by_chance = np.array([0.8, 0.1, 0.1]), np.array([0.05, 0.5])

    def poisson(number: np.ndarray, rate: float) -> np.ndarray:
        scale = np.array([float(factorial(max(n, 0))) for n in number])
        return np.where(number < 0, 0.0, np.exp(-rate) * rate ** np.maximum(number, 0) / scale)

    for _ in range(200):
        likely = np.array([
            share[0] * poisson(inside - 1, by_chance[0]) * poisson(outside, by_chance[1]),
            share[1] * poisson(inside, by_chance[0]) * poisson(outside - 1, by_chance[1]),
            share[2] * poisson(inside, by_chance[0]) * poisson(outside, by_chance[1]),
        ])  # one row for each kind of person
        belongs = likely / likely.sum(axis=0)
        weight = belongs * people
        # One imagined person of each kind keeps the shares and rates above zero.
        share = (weight.sum(axis=1) + 1) / (people.sum() + 3)
        by_chance = np.array([
            ((people * inside).sum() - weight[0].sum() + 0.01) / (people.sum() + 1),
            ((people * outside).sum() - weight[1].sum() + 0.01) / (people.sum() + 1),
        ])  # coincidences for each person
    return {pair: (float(b[0]), float(b[1])) for pair, b in zip(counts, belongs.T)}


def match_people_by_name(shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """(email, person_id, probability) of people in the log who are surely one roster trainee.

    ``shifts`` has email, person and program; the email only tells which rows are one
    person's. ``roster`` has row_id, person_id, last_name, first_name and program. A
    person's usual name and program count, and a trainee's last known ones. No email
    and no person_id comes twice: whoever has several equally good matches is left out.
    """
    people = (
        shifts.select(email_key("email").alias("email"), name_key(F.col("person")).alias("name"), strip("program").alias("program"))
        .filter("email != ''")
        .groupBy("email")
        .agg(F.mode("name", True).alias("name"), F.mode("program", True).alias("program"))
    )
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("row_id"))).alias(c) for c in ("last_name", "first_name", "program")]
    trainees = (
        roster.withColumn("program", strip("program"))
        .groupBy("person_id")
        .agg(*last)
        .select("person_id", name_key(F.concat_ws(" ", "first_name", "last_name")).alias("name"), "program")
    )
    in_program = trainees.filter("program is not null").groupBy("name", "program").agg(
        F.count("*").alias("inside"), F.min("person_id").alias("inside_id")
    )
    anywhere = trainees.groupBy("name").agg(F.count("*").alias("all"), F.min("person_id").alias("only_id"))
    no = F.lit(0).cast("long")
    described = saved(
        people.join(anywhere, "name", "left")
        .join(in_program, ["name", "program"], "left")
        .select(
            "email",
            F.least(F.coalesce("inside", no), F.lit(MOST_NAMESAKES)).alias("inside"),
            F.least(F.coalesce("all", no) - F.coalesce("inside", no), F.lit(MOST_NAMESAKES)).alias("outside"),
            F.coalesce("inside_id", "only_id").alias("person_id"),
        ),
        "people-by-name",
    )
    counts = {(r[0], r[1]): r[2] for r in described.groupBy("inside", "outside").count().collect()}
    chances = _chances(counts) if counts else {}
    sure = [
        (*pair, chance[0] if pair[0] else chance[1])
        for pair, chance in chances.items()
        if pair[0] == 1 or pair == (0, 1)
    ]
    table = described.sparkSession.createDataFrame(sure, "inside long, outside long, probability double")
    found = described.join(F.broadcast(table), ["inside", "outside"]).filter(F.col("probability") >= LEAST_PROBABILITY)
    return (
        found.groupBy("person_id")
        .agg(F.count("*").alias("people"), F.min("email").alias("email"), F.min("probability").alias("probability"))
        .filter("people = 1")
        .select("email", "person_id", "probability")
    )
