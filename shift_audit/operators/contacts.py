"""Program directory preparation and the contact joins of both reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.text import split_coordinator_name, strip

DIRECTOR_COLUMNS = ("director_first_name", "director_last_name", "director_email")


def weekly_directory(directory: DataFrame) -> DataFrame:
    """Directory lines keyed by lower-cased coordinator email and exact program.

    Nothing is deduplicated: a program listed twice gives two contact rows.
    """
    return directory.select(
        F.lower("admin_email").alias("_dir_admin_email"),
        F.col("program").alias("_dir_program"),
        *DIRECTOR_COLUMNS,
    )


def attach_directors(report: DataFrame, directory: DataFrame) -> DataFrame:
    """Left join on (admin_email, program) where nulls match nulls.

    The directory holds one line per program, so Spark broadcasts it by its size.
    """
    d = weekly_directory(directory)
    cond = report["admin_email"].eqNullSafe(d["_dir_admin_email"]) & report["program"].eqNullSafe(
        d["_dir_program"]
    )
    return report.join(d, cond, "left").drop("_dir_admin_email", "_dir_program")


def program_contacts(directory: DataFrame) -> DataFrame:
    """One contact line per distinct trimmed program text, the first by row_id.

    ``program_key`` is the trimmed program lower-cased, so programs that
    differ only in case keep separate lines under one key. The coordinator
    is split into last and first name with empty text for missing parts,
    and the coordinator email is lower-cased.
    """
    trimmed = directory.withColumn("program", strip("program")).filter(F.col("program").isNotNull())
    admin_last, admin_first = split_coordinator_name("coordinator")
    line = F.struct(
        F.col("director_first_name").alias("director_first_name"),
        F.col("director_last_name").alias("director_last_name"),
        F.col("director_email").alias("director_email"),
        admin_first.alias("admin_first_name"),
        admin_last.alias("admin_last_name"),
        F.lower("admin_email").alias("admin_email"),
    )
    first = trimmed.groupBy("program").agg(F.min_by(line, F.col("row_id")).alias("_line"))
    return first.select(
        "program",
        F.lower("program").alias("program_key"),
        "_line.director_first_name",
        "_line.director_last_name",
        "_line.director_email",
        "_line.admin_first_name",
        "_line.admin_last_name",
        "_line.admin_email",
    )


def attach_program_contacts(df: DataFrame, contacts: DataFrame, program_col: str = "program") -> DataFrame:
    """Left join on the lower-cased program; case variants fan out, null never matches.

    Adds directory_program, director names and email, admin first and last
    name and directory_admin_email.
    """
    c = (
        contacts.select(
            F.col("program_key").alias("_program_key"),
            F.col("program").alias("directory_program"),
            *DIRECTOR_COLUMNS,
            "admin_first_name",
            "admin_last_name",
            F.col("admin_email").alias("directory_admin_email"),
        )
    )
    return df.join(c, F.lower(df[program_col]) == c["_program_key"], "left").drop("_program_key")
