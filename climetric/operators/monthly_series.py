"""Indicators from each city's monthly series: drought and level breaks.

Rows are reduced to days and days to months with plain aggregates. What is left is at
most one row per city and calendar month, so windows and per-city functions stay small
however many stations report.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climetric.functions.dates import days_in_month
from climetric.functions.distributions import gamma_cdf, normal_quantile
from climetric.operators.curation import plausible
from climetric.schema import CITY, DATE, MONTH, RAINFALL, TEMPERATURE, YEAR

SPI_LIMIT = 3.0


def month_values(kept: DataFrame, measure: str) -> DataFrame:
    """City, Year, Month and ``value``, the mean over the month's days of each day's mean
    plausible value; only months with a value on at least half their days."""
    value = plausible(measure)
    days = (kept.where(value.isNotNull()).groupBy(CITY, YEAR, MONTH, DATE)
            .agg(F.avg(value).alias("day_value")))
    months = days.groupBy(CITY, YEAR, MONTH).agg(
        F.avg("day_value").alias("value"), F.count(F.lit(1)).alias("days"))
    return (months.where(F.col("days") * 2 >= days_in_month(F.col(YEAR), F.col(MONTH)))
            .select(CITY, YEAR, MONTH, "value"))


@F.pandas_udf(T.DoubleType())
def _precipitation_index(rain: pd.Series, zero_share: pd.Series, shape: pd.Series,
                         scale: pd.Series) -> pd.Series:
    below = gamma_cdf(rain.to_numpy(), shape.to_numpy(), scale.to_numpy())
    return pd.Series(normal_quantile(zero_share + (1 - zero_share) * below, SPI_LIMIT))


def drought_index(kept: DataFrame, min_years: int = 8) -> DataFrame:
    """Three-month standardised precipitation index per city and month.

    Each city and calendar month gets a gamma distribution fitted to its positive
    three-month totals, next to the share of zero totals; the index is the normal quantile
    of a total's cumulative probability. Months need ``min_years`` totals, two distinct
    positive ones among them.
    """
    length = days_in_month(F.col(YEAR), F.col(MONTH))
    months = month_values(kept, RAINFALL).withColumn("rain", F.col("value") * length)
    number = F.col(YEAR) * 12 + F.col(MONTH)
    w = Window.partitionBy(CITY).orderBy(number)
    # The two rows before are the two months before only if no month is missing.
    totals = months.select(
        CITY, YEAR, MONTH, (number - F.lag(number, 2).over(w)).alias("span"),
        (F.col("rain") + F.lag("rain", 1).over(w) + F.lag("rain", 2).over(w)).alias("Rain3")
    ).where("span = 2").drop("span")
    rain = F.when(F.col("Rain3") > 0, F.col("Rain3"))
    fits = totals.groupBy(CITY, MONTH).agg(
        F.count(F.lit(1)).alias("n"), F.count(rain).alias("wet"), F.avg(rain).alias("mean"),
        F.avg(F.ln(rain)).alias("mean_log"), F.min(rain).alias("least"), F.max(rain).alias("most"))
    fits = fits.where((F.col("n") >= min_years) & (F.col("most") > F.col("least")))
    # Rounding can hide the spread of totals that are almost equal.
    a = F.greatest(F.ln("mean") - F.col("mean_log"), F.lit(1e-15))
    fits = fits.withColumn("shape", (1 + F.sqrt(1 + 4 * a / 3)) / (4 * a)).select(
        CITY, MONTH, (1 - F.col("wet") / F.col("n")).alias("zero_share"), "shape",
        (F.col("mean") / F.col("shape")).alias("scale"))
    return totals.join(fits, [CITY, MONTH]).select(
        CITY, YEAR, MONTH, "Rain3",
        _precipitation_index("Rain3", "zero_share", "shape", "scale").alias("SPI"))


def best_stretches(y: np.ndarray, min_length: int, penalty: float) -> list[int]:
    """First places of the stretches into which ``y`` is cut so that squared deviations from
    the stretches' means, plus ``penalty`` per cut, sum to the least.

    Stretches have at least ``min_length`` values unless all of ``y`` is shorter. Of equally
    good ways, the one with the fewest, then the earliest cuts.
    """
    n = len(y)
    centred = y - y.mean()
    sums = np.concatenate(([0.0], np.cumsum(centred)))
    squares = np.concatenate(([0.0], np.cumsum(centred * centred)))
    slack = 1e-12 * (squares[-1] + penalty)
    cost = np.full(n + 1, np.inf)
    cost[0] = -penalty
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(min(min_length, n), n + 1):
        begins = np.arange(0, max(end - min_length, 0) + 1)
        part = sums[end] - sums[begins]
        total = cost[begins] + penalty + squares[end] - squares[begins] - part * part / (end - begins)
        cost[end] = total.min()
        cuts[end] = min((cuts[i] + (int(i),) for i in np.flatnonzero(total <= cost[end] + slack)),
                        key=lambda x: (len(x), x))
    return list(cuts[n])


def temperature_level_breaks(kept: DataFrame, min_months: int = 12) -> DataFrame:
    """Stretches of each city's months between lasting jumps of its temperature level.

    The season is taken out first; a cut has to pay for itself against the noise of
    successive months. One row per stretch: FirstMonth, LastMonth, months, Level and Shift
    from the stretch before.
    """
    months = month_values(kept, TEMPERATURE)
    season = Window.partitionBy(CITY, MONTH)
    city = Window.partitionBy(CITY)
    levels = months.select(
        CITY, F.make_date(YEAR, MONTH, F.lit(1)).alias("first_day"),
        (F.col("value") - F.avg("value").over(season) + F.avg("value").over(city)).alias("level"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("first_day")
        y, n = series["level"].to_numpy(), len(series)
        noise = max(float(np.mean(np.diff(y) ** 2)) / 2, 1e-4) if n > 1 else 1e-4
        begins = best_stretches(y, min_months, 3 * float(np.log(n)) * noise)
        ends = [*begins[1:], n]
        means = np.array([y[i:j].mean() for i, j in zip(begins, ends)])
        days = series["first_day"].to_numpy()
        return pd.DataFrame({
            CITY: series[CITY].iloc[0], "FirstMonth": days[begins], "LastMonth": days[np.array(ends) - 1],
            "months": np.diff([*begins, n]).astype("int32"), "Level": means,
            "Shift": [None, *np.diff(means)]})

    return levels.groupBy(CITY).applyInPandas(
        cut, f"{CITY} string, FirstMonth date, LastMonth date, months int, Level double, Shift double")
