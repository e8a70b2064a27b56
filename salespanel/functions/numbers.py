"""Numeric rules shared by the reports: rounding, growth, shares, display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with ties to even: scale, ``rint``, unscale.

    ``F.round`` rounds half up and ``F.bround`` works on the decimal expansion,
    so both disagree with scale-rint-unscale on doubles such as 17 / 2000 * 100.
    """
    if digits == 0:
        return F.rint(value)
    scale = float(10**digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def plus_zero(value: Column) -> Column:
    """Turn -0.0 into 0.0 (adding 0.0 keeps every other double as it is)."""
    return value + F.lit(0.0)


def ratio_or_signed_inf(numerator: Column, denominator: Column, on_zero: str = "inf") -> Column:
    """``numerator / denominator`` with the zero-denominator rule of the reports.

    For a zero denominator the result is +inf or -inf by the sign of the
    numerator and null when the numerator is 0 too (never NaN). With
    ``on_zero="null"`` a zero denominator always gives null.
    """
    if on_zero not in ("inf", "null"):
        raise ValueError("on_zero must be 'inf' or 'null'")
    if on_zero == "inf":
        at_zero = F.when(numerator > 0, F.lit(POS_INF)).when(numerator < 0, F.lit(NEG_INF))
    else:
        at_zero = F.lit(None).cast("double")
    return (
        F.when(denominator.isNull() | numerator.isNull(), F.lit(None).cast("double"))
        .when(denominator == 0, at_zero)
        .otherwise(F.try_divide(numerator, denominator))
    )


def growth_pct(sales: Column, prior: Column, on_zero: str = "inf") -> Column:
    """Year-over-year growth in percent: (sales - prior) / prior * 100, unrounded.

    Subtract, divide, multiply, in that order, so the doubles match a plain
    evaluation of the formula.
    """
    if on_zero not in ("inf", "null"):
        raise ValueError("on_zero must be 'inf' or 'null'")
    if on_zero == "inf":
        at_zero = F.when(sales > 0, F.lit(POS_INF)).when(sales < 0, F.lit(NEG_INF))
    else:
        at_zero = F.lit(None).cast("double")
    return (
        F.when(prior.isNull(), F.lit(None).cast("double"))
        .when(prior == 0, at_zero)
        .otherwise(F.try_divide(sales - prior, prior) * F.lit(100.0))
    )


def share_pct(part: Column, total: Column) -> Column:
    """part / total * 100 rounded to one decimal, ties to even.

    A zero total gives null for a zero part and a signed infinity otherwise.
    """
    exact = F.try_divide(part, total) * F.lit(100.0)
    return (
        F.when(total == 0, F.when(part > 0, F.lit(POS_INF)).when(part < 0, F.lit(NEG_INF)))
        .otherwise(plus_zero(round_half_even(exact, 1)))
    )


def format_units(value: Column) -> Column:
    """Whole units with comma thousands separators: 1234.4 -> '1,234'; null -> ''."""
    whole = plus_zero(round_half_even(value))
    return F.coalesce(F.format_number(whole, 0), F.lit(""))


def format_pct(value: Column) -> Column:
    """One-decimal percentage text: 6.25 -> '6.2%', -0.04 -> '-0.0%', inf -> 'inf%', null -> ''."""
    rounded = round_half_even(value, 1)
    return (
        F.when(value.isNull() | F.isnan(value), F.lit(""))
        .when(value == F.lit(POS_INF), F.lit("inf%"))
        .when(value == F.lit(NEG_INF), F.lit("-inf%"))
        .otherwise(F.format_string("%.1f%%", rounded))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds as a double; independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def wall_clock(value) -> Column:
    """A wall-clock time (datetime or ISO text) as a zone-less timestamp literal.

    Going through text keeps it independent of both the Python process's and
    the session's time zone.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock timestamp, ignoring any time zone.

    Computed as a difference of two zone-less timestamps, so it is monotonic
    in the stored value even across daylight-saving changes of the session zone.
    """
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", origin, ts.cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)
