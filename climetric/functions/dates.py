"""Date expressions for observation days.

An observation day is written as a four-digit year, optionally followed by
``-month`` and ``-day`` (one or two digits each); after a day, a space or ``T``
may introduce any further text such as a time of day. Surrounding white space
is ignored and a missing month or day means 1. Anything else (slashes, day
first, no separators, impossible days such as 2023-02-29) does not parse.

The rule is written with built-in expressions only, so it stays inside
whole-stage code generation and behaves the same with ANSI mode on or off.
``DATE_PATTERN`` states the same grammar as a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, optional month, optional day, optional time part after ' ' or 'T'.
DATE_PATTERN = r"(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$"


# Other ways a day is written: day first with dashes or slashes, year first with slashes,
# and eight digits. Any other text matches the last branch and leaves only the dashes.
OTHER_DAY_FORMS = (r"(?s)^(?:(\d{1,2})([-/])(\d{1,2})\2(?!0000)(\d{4})|(?!0000)(\d{4})/(\d{1,2})/(\d{1,2})"
                   r"|(?!0000)(\d{4})(\d\d)(\d\d)|.*)\z")
_YEAR_MONTH_DAY = "$4$5$8-$3$6$9-$1$7$10"

# Characters trimmed from both ends of the text before parsing.
WHITE_SPACE = " \t\n\r\f\u000b"


def days_in_month(year: Column, month: Column) -> Column:
    """Calendar length of a month; February has 29 days in leap years."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def parse_observation_date(text: Column) -> Column:
    """The observation day written in ``text``, or null when it does not parse.

    Spark's own date cast reads exactly these shapes (year, month, day, and
    after the day a space or 'T' with anything, impossible days rejected) but
    also allows a sign and longer years; the guard below keeps the year to
    four digits (a '-' or the end after them, no sign, not year 0). The whole
    rule is plain string functions, with no regular expression.
    """
    stripped = F.btrim(text, F.lit(WHITE_SPACE))
    four_digit_year = (
        ((F.length(stripped) == 4) | (F.substring(stripped, 5, 1) == "-"))
        & ~stripped.startswith("+") & ~stripped.startswith("-"))
    day = stripped.try_cast("date")
    return F.when(four_digit_year & (F.year(day) >= 1), day)


def repair_observation_date(text: Column) -> Column:
    """Like ``parse_observation_date``, and failing that a day written in one of
    ``OTHER_DAY_FORMS``. Only texts that do not parse are rewritten."""
    rewritten = F.regexp_replace(F.btrim(text, F.lit(WHITE_SPACE)), OTHER_DAY_FORMS, _YEAR_MONTH_DAY)
    return F.coalesce(parse_observation_date(text), rewritten.try_cast("date"))
