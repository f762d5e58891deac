"""Scalar column helpers with the exact-number rules every operator follows.

Money stays decimal until the final projection; percentages are computed in
exact decimal arithmetic and rounded half up; ratios that are reported
unrounded are one double division of exact operands; a zero denominator gives
NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_DECIMAL = "decimal(20,0)"
MONEY_SUM_DECIMAL = "decimal(24,2)"

# Micro-seconds per hour and per day.
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_id(c: str | Column) -> Column:
    """A text id as bytes, in half the space if it is lower-case hex; different ids stay different.

    Ids make up most of what joins and groupings by id send between tasks.
    """
    raw = F.unhex(col(c))
    return F.when(F.lower(F.hex(raw)) == col(c), F.concat(F.unhex(F.lit("01")), raw)) \
        .otherwise(F.concat(F.unhex(F.lit("00")), col(c).cast("binary")))


def unpacked_id(c: str | Column) -> Column:
    """The text id that ``packed_id`` made ``c`` from."""
    rest = F.substring(col(c), 2, 2**31 - 1)
    return F.when(F.substring(col(c), 1, 1) == F.unhex(F.lit("01")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp without zone, as a date."""
    return F.trunc(col(ts).cast("date"), "month")


def item_revenue(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Revenue of one item: price + freight, NULL when either part is NULL."""
    return col(price) + col(freight)


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def count_pct(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """num * 100 / den for counts, rounded half up in exact decimals; NULL if den is 0."""
    ratio = F.try_divide(col(num).cast(COUNT_DECIMAL) * F.lit(100), col(den).cast(COUNT_DECIMAL))
    return F.round(ratio, places).cast("double")


def money_pct(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """num * 100 / den for money sums, rounded half up in exact decimals; NULL if den is 0."""
    ratio = F.try_divide(col(num).cast(MONEY_SUM_DECIMAL) * F.lit(100),
                         col(den).cast(MONEY_SUM_DECIMAL))
    return F.round(ratio, places).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """Unrounded num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100, unrounded; NULL for a NULL or zero base."""
    cur, prev = col(current).cast("double"), col(previous).cast("double")
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed micro-seconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from start to end in fractional hours."""
    return micros_between(start, end) / F.lit(float(US_PER_HOUR))


def floor_days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed time floored to whole days: 23 hours is 0, minus one hour is -1."""
    return F.floor(micros_between(start, end) / F.lit(float(US_PER_DAY))).cast("long")


def strictly_before(a: str | Column, b: str | Column) -> Column:
    """a < b with both present; a comparison with NULL is false, never NULL."""
    return F.coalesce(col(a) < col(b), F.lit(False))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round a double half up by going through an exact decimal."""
    return F.round(col(c).cast("decimal(38,10)"), places).cast("double")


def blank(c: str | Column) -> Column:
    """NULL, empty, or spaces only."""
    return F.coalesce(F.trim(col(c)), F.lit("")) == F.lit("")
