"""Column functions on wall-clock time: epoch offsets, rounding to a grid, calendar parts, cycles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch() -> Column:
    """1970-01-01 00:00 as a TIMESTAMP_NTZ literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ, with no time-zone conversion."""
    return F.timestamp_diff("SECOND", epoch(), ts)


def epoch_micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch(), ts)


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    m = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.timestamp_add("MINUTE", m, ts)


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    s = F.lit(seconds) if isinstance(seconds, int) else seconds
    return F.timestamp_add("SECOND", s, ts)


def round_down(ts: Column, res: int = 10) -> Column:
    """Moves the minute down to a multiple of `res`; seconds are kept."""
    return add_minutes(ts, -(F.minute(ts) % res))


def round_up(ts: Column, res: int = 10) -> Column:
    """Adds `res - minute % res` minutes, so an aligned time moves a whole step; seconds are kept."""
    return add_minutes(ts, F.lit(res) - (F.minute(ts) % res))


def round_nearest(ts: Column, res: int = 10, up_from: int = 6) -> Column:
    """Rounds up when `minute % res >= up_from`, else down (the export tooling's rule for res 10)."""
    return F.when((F.minute(ts) % res) >= up_from, round_up(ts, res)).otherwise(round_down(ts, res))


def floor_time(ts: Column, seconds: int) -> Column:
    """True floor of a timestamp to a multiple of `seconds` since the epoch (drops seconds too)."""
    e = epoch_seconds(ts)
    return add_seconds(epoch(), e - F.pmod(e, F.lit(seconds)))


def cyclic(x: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*x/period."""
    angle = x * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


# Calendar parts and the periods used for their cyclic encoding, as the feature tables expect them:
# hour over 23, weekday (Monday 0) over 6, monthday (days in the month) over 31, month over 12.
CALENDAR_PERIODS = {"hour": 23, "weekday": 6, "monthday": 31, "month": 12}


def calendar_columns(ts: Column) -> list[Column]:
    """hour, weekday, monthday, month and their `_sin` / `_cos` encodings, in that order."""
    parts = {
        "hour": F.hour(ts),
        "weekday": F.weekday(ts),
        "monthday": F.dayofmonth(F.last_day(ts)),
        "month": F.month(ts),
    }
    cols = [c.cast("int").alias(name) for name, c in parts.items()]
    for name, c in parts.items():
        s, co = cyclic(c.cast("double"), CALENDAR_PERIODS[name])
        cols += [s.alias(f"{name}_sin"), co.alias(f"{name}_cos")]
    return cols


def array_gcd(values: Column) -> Column:
    """Greatest common divisor of an array of positive BIGINTs (NULL for an empty array).

    Euclid's algorithm folded over the array; 92 rounds bound the steps for any pair of 64-bit values.
    """

    def step(s, _i):
        return F.when(s["b"] == 0, s).otherwise(
            F.struct(s["b"].alias("a"), F.pmod(s["a"], s["b"]).alias("b"))
        )

    def pair_gcd(acc, x):
        return F.when(acc.isNull(), x).otherwise(
            F.aggregate(F.sequence(F.lit(1), F.lit(92)),
                        F.struct(acc.alias("a"), x.alias("b")), step, lambda s: s["a"])
        )

    return F.aggregate(values, F.lit(None).cast("bigint"), pair_gcd)
