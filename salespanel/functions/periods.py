"""Parsing of period headers and calendar helpers.

Monthly headers are six ASCII digits ``YYYYMM`` (month 01-12) and stand for
the first day of the month. Weekly headers name the first day of the week as
``yyyy-M-d``, ``yyyy/M/d`` (one or two digit month and day) or ``yyyyMMdd``;
the date is kept as written, never moved to another weekday. A header that
does not match, or names no real date, parses to null. Text is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salespanel.constants import MONTHLY, WEEKLY

MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"
DASHED_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
SLASHED_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
COMPACT_PATTERN = r"^[0-9]{8}\z"


def parse_month_header(header: Column) -> Column:
    """``YYYYMM`` -> first day of that month, else null."""
    canonical = F.concat(F.substring(header, 1, 4), F.lit("-"), F.substring(header, 5, 2), F.lit("-01"))
    return F.when(header.rlike(MONTH_PATTERN), F.try_to_date(canonical, "yyyy-MM-dd"))


def parse_week_header(header: Column) -> Column:
    """``yyyy-M-d``, ``yyyy/M/d`` or ``yyyyMMdd`` -> that date, else null."""
    compact = F.concat(
        F.substring(header, 1, 4), F.lit("-"), F.substring(header, 5, 2), F.lit("-"), F.substring(header, 7, 2)
    )
    canonical = (
        F.when(header.rlike(DASHED_PATTERN), header)
        .when(header.rlike(SLASHED_PATTERN), F.translate(header, "/", "-"))
        .when(header.rlike(COMPACT_PATTERN), compact)
    )
    return F.try_to_date(canonical, "yyyy-M-d")


def parse_period_header(grain: Column, header: Column) -> Column:
    """Parse a header under the rules of its file's grain."""
    return (
        F.when(grain == F.lit(MONTHLY), parse_month_header(header))
        .when(grain == F.lit(WEEKLY), parse_week_header(header))
    )


def parse_period_headers(grain: Column, headers: Column) -> Column:
    """Parse a whole header array at once (no explode, no shuffle)."""
    return F.transform(headers, lambda h: parse_period_header(grain, h))


def iso_week(period: Column) -> Column:
    """ISO-8601 week number, 1-53, without its year (2024-12-30 -> 1)."""
    return F.weekofyear(period).cast("int")


def iso_year(period: Column) -> Column:
    """ISO-8601 week-numbering year (2024-12-30 -> 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), period).cast("int")


def month_index(period: Column) -> Column:
    """Months since year 0, so calendar months can be compared by subtraction."""
    return F.year(period) * 12 + F.month(period) - 1
