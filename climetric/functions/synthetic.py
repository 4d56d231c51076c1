"""Reproducible random draws and seasonal curves as column expressions.

Random values come from a keyed hash of (seed, key columns, salt) rather than
from ``rand()``: the same seed gives the same value for the same row whatever
the partitioning or cluster layout, and every draw is computed inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def keyed_uniform(seed: int, keys: list[Column], salt: str) -> Column:
    """A uniform value in (0, 1) determined by the seed, the row's keys and a salt."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, keys: list[Column], salt: str) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_uniform(seed, keys, salt + ":u1")
    u2 = keyed_uniform(seed, keys, salt + ":u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def seasonal_baseline(date: Column, level: float = 20.0, amplitude: float = 10.0,
                      period: float = 365.0) -> Column:
    """``level + amplitude * sin(2 pi d / period)``, d being the day of the year.

    The period stays 365 in leap years, so day 366 continues the curve.
    """
    return F.lit(level) + F.lit(amplitude) * F.sin(
        F.lit(2.0 * math.pi) * F.dayofyear(date) / F.lit(period))


def bounded_noise(seed: int, keys: list[Column], salt: str, mean: Column | float,
                  sd: float, low: float | None = None, high: float | None = None) -> Column:
    """Normal noise around a constant or a column, clipped (not redrawn) to [low, high]."""
    centre = mean if isinstance(mean, Column) else F.lit(float(mean))
    value = centre + F.lit(float(sd)) * standard_normal(seed, keys, salt)
    if low is not None:
        value = F.greatest(value, F.lit(float(low)))
    if high is not None:
        value = F.least(value, F.lit(float(high)))
    return F.when(centre.isNotNull(), value)


def seasonal_exponential(seed: int, keys: list[Column], salt: str, month: Column,
                         months: tuple[int, int], mean_in: float, mean_out: float) -> Column:
    """Exponential draw whose mean is ``mean_in`` for months in the inclusive range."""
    scale = F.when(month.between(months[0], months[1]), F.lit(mean_in)).otherwise(F.lit(mean_out))
    return -scale * F.log(keyed_uniform(seed, keys, salt))


def inject_null(value: Column, seed: int, keys: list[Column], salt: str, p: float) -> Column:
    """``value``, or null with probability ``p`` (independently per salt)."""
    return F.when(keyed_uniform(seed, keys, salt) >= F.lit(float(p)), value)
