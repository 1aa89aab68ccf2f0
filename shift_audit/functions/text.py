"""Text normalisation expressions for names, emails, programs and flags.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: the ASCII controls tab,
# line feed, vertical tab, form feed and carriage return, next line (U+0085),
# and every space, line and paragraph separator (category Z, which holds the
# no-break spaces).
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_EDGE_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# In-violation flag texts that mean "yes" once trimmed and lower-cased.
TRUTHY_FLAGS = ("yes", "y")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Spark's ``trim`` only removes the ASCII space, so tabs and no-break
    spaces need the regular expression.
    """
    return F.regexp_replace(col_of(c), _EDGE_WHITE_SPACE, "")


def email_key(c: str | Column, trim: bool = True) -> Column:
    """Lower-cased email, optionally stripped of edge white space."""
    c = col_of(c)
    return F.lower(strip(c)) if trim else F.lower(c)


def is_blank(c: str | Column) -> Column:
    """True when the text is null or empty after stripping."""
    c = col_of(c)
    return c.isNull() | (strip(c) == F.lit(""))


def _first_comma_parts(c: str | Column) -> Column:
    return F.split(col_of(c), ",", 2)


def before_first_comma(c: str | Column) -> Column:
    """Stripped text before the first comma; the stripped whole when there is none."""
    return strip(F.get(_first_comma_parts(c), 0))


def after_first_comma(c: str | Column) -> Column:
    """Stripped text after the first comma; null when there is no comma."""
    return strip(F.get(_first_comma_parts(c), 1))


def split_person_name(c: str | Column) -> tuple[Column, Column]:
    """``Last, First`` into ``(last_name, first_name)``.

    No comma gives the whole text as the last name and a null first name; a
    null input gives two nulls.
    """
    return before_first_comma(c), after_first_comma(c)


def split_coordinator_name(c: str | Column) -> tuple[Column, Column]:
    """Coordinator ``Last, First`` into ``(last, first)`` with empty text for gaps.

    A null coordinator reads as empty text, and a missing first part gives
    ``''`` rather than null, so contact columns are never null for a matched
    directory line.
    """
    filled = F.coalesce(col_of(c), F.lit(""))
    return (
        F.coalesce(before_first_comma(filled), F.lit("")),
        F.coalesce(after_first_comma(filled), F.lit("")),
    )


def is_flagged(c: str | Column) -> Column:
    """True when the in-violation text means yes; null and anything else is false."""
    return F.coalesce(F.lower(strip(c)).isin(*TRUTHY_FLAGS), F.lit(False))


def contains_ignore_case(c: str | Column, text: str) -> Column:
    """Case-insensitive substring test; null never matches."""
    return F.coalesce(F.lower(col_of(c)).contains(text.lower()), F.lit(False))
