"""Exact arithmetic for unit counts, means and percentages.

Reports must round exact ratios half away from zero, and unit counts must
truncate exact products.  Doubles get both wrong at the edges (23/80*100 is
28.749999... as a double; 793/91*7 truncates to 60 instead of 61), and
``avg`` on a decimal rounds to four places before the final rounding.  So every
ratio goes through :func:`round_ratio`, which works on integers (or exact
decimals) with Spark's integral ``div``:

    sign(n/d) * ((2*|n|*10^k + |d|) div (2*|d|)) / 10^k

Intermediates are ``decimal(38, 6)`` so large sums cannot overflow a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working type for exact intermediates: 32 integer digits, 6 decimals.
EXACT = "decimal(38,6)"


def exact(col: Column | str) -> Column:
    """Cast to the exact working decimal type."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)


def idiv(numerator: Column, denominator: Column) -> Column:
    """Integral division truncating toward zero (Spark SQL ``div``), as a long."""
    return F.call_function("div", numerator, denominator)


def trunc_div(numerator: Column, denominator: Column) -> Column:
    """``trunc(numerator / denominator)`` computed exactly; null when the denominator is 0."""
    n = exact(numerator)
    d = exact(denominator)
    return F.when(d != 0, idiv(n, d))


def round_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both sides may be integers or decimals; the quotient is exact before the
    single rounding step.  Returns a double, or null when the denominator is 0
    or either side is null.
    """
    n = exact(numerator)
    d = exact(denominator)
    two_pow = F.lit(2 * 10**scale).cast("decimal(38,0)")
    q = idiv(F.abs(n) * two_pow + F.abs(d), F.abs(d) * F.lit(2).cast("decimal(38,0)"))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**scale)))


def round_half_up(value: Column, scale: int) -> Column:
    """Round a value half away from zero, once, returned as a double.

    A double is rounded by the decimal digits that it prints as.
    """
    return F.round(value, scale).cast("double")


def typed_number(text: Column) -> Column:
    """Typed text as a double; null when, but for spaces around it, it isn't a decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), trimmed.try_cast("double"))


def mean_parts(value: Column) -> tuple[Column, Column, Column, Column]:
    """Sums and counts that :func:`rounded_mean` needs; they may be summed over groups first."""
    fitting = value.cast("string").try_cast("decimal(30,12)")
    return F.sum(fitting), F.count(fitting), F.sum(value.cast("double")), F.count(value)


def rounded_mean(total: Column, fitting: Column, total_double: Column, count: Column, scale: int) -> Column:
    """Mean rounded half away from zero, from the sums and counts of :func:`mean_parts`.

    Exact to twelve decimals while every value fits; a mean that includes a
    larger value is taken in doubles, so none is dropped.
    """
    # These types leave room for all twelve decimals; a larger total is divided in doubles.
    sized = total.try_cast("decimal(29,12)")
    doubled = F.abs(sized) * F.lit(2 * 10**scale).cast("decimal(6,0)") + fitting.cast("decimal(20,0)")
    steps = idiv(doubled, fitting * 2) * F.signum(total)
    exact_mean = F.when(fitting > 0, steps / F.lit(float(10**scale)))
    return F.when((fitting == count) & (sized.isNotNull() | total.isNull()), exact_mean).otherwise(F.round(total_double / F.when(count > 0, count), scale))


def round_ratio_int(numerator: Column, denominator: Column, scale: int) -> Column:
    """:func:`round_ratio` for integer columns in long arithmetic (fast; no decimal objects).

    For per-row use where ``|numerator| * 2 * 10^scale`` stays well inside a
    long, such as stock against a storage limit.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    q = idiv(F.abs(n) * F.lit(2 * 10**scale) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**scale)))
