"""A small monthly store of mergeable sketches that answers questions about any period.

Per state and month the store keeps a quantile sketch of temperature, a sketch of the
distinct cities and exact counts. Sketches of months merge into the sketch of a period, so
the readings are read once, when the store is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.operators.cleaning import attach_group_stat
from climetric.schema import CITY, MONTH, TEMPERATURE, YEAR

#: Size of the quantile sketches: ranks are off by less than 0.3 % in 99 of 100 cases.
QUANTILE_SIZE = 1000
#: Size of the distinct-count sketches as a power of two: a standard error of 0.8 %.
DISTINCT_SIZE = 14


def monthly_store(kept: DataFrame, places: DataFrame) -> DataFrame:
    """One row per state (null for unregistered cities) and month (year * 100 + month)."""
    value = F.when(~F.isnan(TEMPERATURE), F.col(TEMPERATURE))
    rows = attach_group_stat(kept.select(CITY, YEAR, MONTH, value.alias("value")),
                             places.select(CITY, "state_code"), [CITY])
    return rows.groupBy("state_code", (F.col(YEAR) * 100 + F.col(MONTH)).alias("month")).agg(
        F.count("value").alias("n"),
        F.kll_sketch_agg_double("value", F.lit(QUANTILE_SIZE)).alias("temperatures"),
        # Hashed, since these sketches would leave out an empty name.
        F.hll_sketch_agg(F.xxhash64(CITY), F.lit(DISTINCT_SIZE)).alias("cities"))


def years_and_decades(store: DataFrame) -> DataFrame:
    """``FirstMonth``, ``LastMonth`` and ``month`` of every calendar year and decade with data."""
    year = F.floor(F.col("month") / 100)
    decade = F.floor(year / 10) * 10
    return store.select("month").distinct().select("month", F.inline(F.array(
        F.struct((year * 100 + 1).cast("int").alias("FirstMonth"), (year * 100 + 12).cast("int").alias("LastMonth")),
        F.struct((decade * 100 + 1).cast("int").alias("FirstMonth"),
                 ((decade + 9) * 100 + 12).cast("int").alias("LastMonth")))))


def listed_periods(store: DataFrame, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """The same for given first and last months, such as (200001, 200912)."""
    given = F.filter(F.array(*[F.struct(F.lit(a).alias("FirstMonth"), F.lit(b).alias("LastMonth"))
                               for a, b in dict.fromkeys(periods)]),
                     lambda p: F.col("month").between(p["FirstMonth"], p["LastMonth"]))
    return store.select("month").distinct().select("month", F.inline(given))


def period_temperatures(store: DataFrame, periods: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Temperature quantiles and distinct cities per period and state, from the store alone.

    ``periods`` lists first and last months; by default every calendar year and decade.
    """
    months = years_and_decades(store) if periods is None else listed_periods(store, periods)
    merged = (store.join(F.broadcast(months), "month").groupBy("state_code", "FirstMonth", "LastMonth")
              .agg(F.sum("n").cast("bigint").alias("n"),
                   F.kll_merge_agg_double("temperatures").alias("sketch"),
                   F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("cities")))
    quantiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name)
                 for name, q in (("P10", 0.1), ("P50", 0.5), ("P90", 0.9))]
    return merged.select("state_code", "FirstMonth", "LastMonth", "n", *quantiles, "cities")
