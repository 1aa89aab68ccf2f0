"""Work-hours compliance audits of trainee shift logs, built on Spark DataFrames."""

from shift_audit.policy import MONTHLY, WEEKLY, Policy

__all__ = ["MONTHLY", "WEEKLY", "Policy"]
