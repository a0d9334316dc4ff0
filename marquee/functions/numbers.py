"""Reading numbers out of catalogue text, and exact arithmetic on ratings.

Every reader is lenient: text that is not a well-formed number becomes null instead
of failing the job, so the same code runs with ANSI mode on or off.

Ratings carry one decimal. Means over them are computed from the exact integer sum
of tenths and divided once, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import _col

# Shapes of valid numbers, after trimming spaces. ``\z`` is the very end of the
# text; ``$`` would also match before a final line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"
RATING_PATTERN = r"^[0-9]{1,2}(\.[0-9])?\z"

RATING_TYPE = "decimal(3,1)"


def parse_integer(c: Column | str, data_type: str = "int") -> Column:
    """An optional minus and ASCII digits, after trimming spaces, that fit the type."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(data_type))


def parse_rating(c: Column | str) -> Column:
    """One or two ASCII digits, optionally a point and one digit, as decimal(3,1)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(RATING_PATTERN), t.try_cast(RATING_TYPE))


def parse_flag(c: Column | str) -> Column:
    """``1`` is true, ``0`` is false, anything else is null."""
    c = _col(c)
    return F.when(c == F.lit("1"), F.lit(True)).when(c == F.lit("0"), F.lit(False))


def decade(year: Column | str) -> Column:
    """The year truncated toward zero to its decade: 1987 gives 1980, -1 gives 0."""
    y = _col(year)
    return (y - y % F.lit(10)).cast("int")


def tenths(rating: Column | str) -> Column:
    """A one-decimal rating as its exact whole number of tenths."""
    return (_col(rating) * F.lit(10)).cast("bigint")


def int_div(a: Column, b: Column) -> Column:
    """Integer quotient of a non-negative ``a`` by a positive ``b``, exactly.

    ``a - a % b`` is a multiple of ``b``, so the division has no remainder.
    """
    return ((a - a % b) / b).cast("bigint")


def mean_from_tenths(sum_tenths: Column, n: Column) -> Column:
    """Exact mean of ratings given the sum of their tenths and their count.

    The double is the correctly rounded quotient; null when ``n`` is 0.
    """
    return F.when(n > 0, sum_tenths.cast("double") / (n * F.lit(10)).cast("double"))


def rounded_mean_from_tenths(sum_tenths: Column, n: Column) -> Column:
    """Exact mean rounded half up to two decimals; null when ``n`` is 0.

    mean x 100 = 10 s / n, and half-up rounding of a non-negative ratio a / b
    is (2a + b) div 2b, all in integers.
    """
    hundredths = int_div(F.lit(20) * sum_tenths + n, F.lit(2) * n)
    return F.when(n > 0, hundredths.cast("double") / F.lit(100.0))


def mean_rating(rating: Column | str) -> Column:
    """Aggregate: exact mean of the non-null ratings, as a double."""
    r = _col(rating)
    return mean_from_tenths(F.sum(tenths(r)), F.count(r))


def rounded_mean_rating(rating: Column | str) -> Column:
    """Aggregate: exact mean of the non-null ratings, rounded half up to 2 places."""
    r = _col(rating)
    return rounded_mean_from_tenths(F.sum(tenths(r)), F.count(r))


def percent(part: Column, whole: Column) -> Column:
    """``100 x part / whole`` as a double from the exact integers; null if whole is 0."""
    return F.when(whole > 0, (F.lit(100) * part).cast("double") / whole.cast("double"))


def percent_text(part: Column, whole: Column) -> Column:
    """``100 x part / whole`` rounded half up to one decimal, as text like ``12.5%``.

    Empty when the percentage is 3 or less. Computed from the exact ratio in
    integers, so 6.25 prints as 6.3.
    """
    pct_tenths = int_div(F.lit(2000) * part + whole, F.lit(2) * whole)
    text = F.concat(
        int_div(pct_tenths, F.lit(10)).cast("string"),
        F.lit("."),
        (pct_tenths % F.lit(10)).cast("string"),
        F.lit("%"),
    )
    return F.when(F.lit(100) * part <= F.lit(3) * whole, F.lit("")).otherwise(text)
