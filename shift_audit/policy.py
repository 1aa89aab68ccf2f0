"""Audit policy: the rules on which the weekly and monthly reports differ.

The detectors are shared; a ``Policy`` tells them how wide a week is, how the
watched work type is matched, how emails are keyed, how violation messages
are written, how a reversed shift is counted and whose identity a person is
shown under. ``WEEKLY`` and ``MONTHLY`` reproduce the two established reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import timedelta

# Roster statuses that are never chased for missing hours.
EXCLUDED_STATUSES = ("Chief Resident",)


@dataclass(frozen=True)
class Policy:
    name: str
    # Last start time that still belongs to a week, counted from its Sunday:
    # "sat_2359" is Saturday 23:59:00, "sat_0000" Saturday 00:00:00 and
    # "full" the half-open week up to the next Sunday.
    week_end: str
    # "exact" compares the work type to ``watched_work_type`` exactly;
    # "contains" looks for it anywhere, ignoring case.
    work_type_match: str
    watched_work_type: str
    # Strip edge white space from trainee emails before lower-casing them.
    trim_emails: bool
    # Text put in a violation message when the rule text is null; None drops
    # the message.
    null_rule_text: str | None
    strip_messages: bool
    # "none": an end date before the start date covers no date;
    # "start_day": it covers the start date.
    reversed_shift: str
    # "first_non_null": each identity column takes its first non-null value
    # over the person's findings; "roster_last": the last roster record, else
    # the first offending shift, as a whole.
    identity: str
    # "weekly" labels a week ``MM/dd/yyyy-MM/dd/yyyy``; "monthly" lists the
    # ``yyyy-MM-dd to yyyy-MM-dd`` labels of all missed weeks.
    label_style: str
    min_days: int = 5
    excluded_statuses: tuple[str, ...] = field(default=EXCLUDED_STATUSES)

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)

    @property
    def last_start_offset(self) -> timedelta:
        """Offset from Sunday 00:00 of the last start time inside the week."""
        if self.week_end == "sat_2359":
            return timedelta(days=6, hours=23, minutes=59)
        if self.week_end == "sat_0000":
            return timedelta(days=6)
        if self.week_end == "full":
            return timedelta(days=7) - timedelta(microseconds=1)
        raise ValueError(f"unknown week_end {self.week_end!r}")


WEEKLY = Policy(
    name="weekly",
    week_end="sat_2359",
    work_type_match="exact",
    watched_work_type="ResQ Working",
    trim_emails=False,
    null_rule_text=None,
    strip_messages=False,
    reversed_shift="none",
    identity="first_non_null",
    label_style="weekly",
)

MONTHLY = Policy(
    name="monthly",
    week_end="sat_0000",
    work_type_match="contains",
    watched_work_type="resq",
    trim_emails=True,
    null_rule_text="nan",
    strip_messages=True,
    reversed_shift="start_day",
    identity="roster_last",
    label_style="monthly",
)
