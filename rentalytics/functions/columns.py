"""Scalar column expressions: segments, guarded percentages, delay predicates,
histogram bins and hash-based, partition-independent row assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELAY = "delay_at_checkout_in_minutes"
GAP = "time_delta_with_previous_rental_in_minutes"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(c: str | Column) -> Column:
    """Lower-case, strip leading and trailing spaces; empty becomes null."""
    return F.nullif(F.lower(F.trim(col(c))), F.lit(""))


def segment(c: str | Column = "checkin_type") -> Column:
    """The check-in segment of a raw ``checkin_type`` value."""
    return normalized_text(c)


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator * F.lit(100), denominator).cast("double"),
                      F.lit(0.0))


def is_late(delay: str | Column = DELAY) -> Column:
    """Strictly positive delay; null, zero and negative delays are on time."""
    return F.coalesce(col(delay) > 0, F.lit(False))


def is_consecutive(gap: str | Column = GAP) -> Column:
    """A known gap marks a rental that follows an earlier rental of the car."""
    return col(gap).isNotNull()


def is_conflict(delay: str | Column = DELAY, gap: str | Column = GAP) -> Column:
    """The rental's own delay exceeds the planned gap before it.

    False for a null delay and when the delay equals the gap.
    """
    d, g = col(delay), col(gap)
    return F.coalesce(g.isNotNull() & (d > 0) & (d > g), F.lit(False))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def histogram_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin of ``x`` over ``[lo, hi]``; the maximum lands in the last bin,
    and a constant column has the single bin 0."""
    raw = F.floor((x - lo) * F.lit(bins) / (hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def md5_below(key: Column, salt: str, bound_hex: str) -> Column:
    """True when the hex md5 of ``'<salt>:' || key`` sorts below ``bound_hex``.

    Depends only on the key, so the assignment is the same on any run, order or
    partitioning.
    """
    return F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string"))) < F.lit(bound_hex)


def md5_bucket(key: Column, salt: str, buckets: int) -> Column:
    """A bucket in ``0..buckets-1`` from the first 32 bits of ``md5('<salt>:' || key)``."""
    head = F.conv(F.substring(F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string"))), 1, 8),
                  16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("int")


def utc_date(timestamp: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(timestamp)) / 86_400_000_000).cast("int"))
