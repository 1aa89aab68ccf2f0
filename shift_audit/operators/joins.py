"""Joins that keep one hot key from landing in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(many: DataFrame, few: DataFrame, keys: list[str], spread_by: str, salts: int = SALTS) -> DataFrame:
    """Inner join whose ``many`` rows of one key are shared among ``salts`` tasks.

    ``few`` has one row per key and is repeated once per salt. ``spread_by`` is a
    column of ``many`` with different values within a key, such as its row_id.
    """
    salted = many.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    repeated = few.withColumn("_salt", F.explode(F.array(*[F.lit(k) for k in range(salts)])))
    return salted.join(repeated, [*keys, "_salt"]).drop("_salt")
