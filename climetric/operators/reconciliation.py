"""Comparing a load that waits with the history already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.functions.dates import parse_observation_date
from climetric.operators.cleaning import kept_observations, semi_join_keys
from climetric.operators.quality import canonical_nan
from climetric.schema import CITY, DATE, MEASURES
from climetric.session import materialize
from climetric.sources import landing


def compare_with_history(landed: DataFrame, history: DataFrame) -> DataFrame:
    """The landed rows with their parsed ``day`` and ``kind``: dropped (cleaning drops them),
    new, same or conflicting.

    A row is new when history has no kept row of its city and day, same when one of them
    equals it in all measures (null equals null, NaN equals NaN). The load is small next to
    the history: its days, and then its cities and days, are broadcast to the scan of the
    history, so only rows that can answer leave it.
    """
    rows = canonical_nan(landed).withColumn("day", parse_observation_date(F.col(DATE)))
    keys = materialize(rows.select(CITY, F.col("day").alias(DATE)).dropna().distinct(), "landed-keys")
    # There are no more days than the calendar has, so this set always stays small.
    recorded = kept_observations(history).select(CITY, DATE, *MEASURES).join(
        F.broadcast(keys.select(DATE).distinct()), DATE, "left_semi")
    known = materialize(canonical_nan(semi_join_keys(recorded, keys, [CITY, DATE]))
                        .groupBy(CITY, DATE, *MEASURES).agg(F.lit(True).alias("same")), "known-rows")
    own = known.select(*[F.col(c).alias("__" + c) for c in (CITY, DATE, *MEASURES)], "same")
    equal = (F.col(CITY) == F.col("__" + CITY)) & (F.col("day") == F.col("__" + DATE))
    for m in MEASURES:
        equal = equal & F.col(m).eqNullSafe(F.col("__" + m))
    seen = known.select(CITY, F.col(DATE).alias("day")).distinct().withColumn("seen", F.lit(True))
    kind = (F.when(F.col(CITY).isNull() | F.col("day").isNull(), "dropped")
            .when(F.col("same"), "same").when(F.col("seen"), "conflicting").otherwise("new"))
    return rows.join(own, equal, "left").join(seen, [CITY, "day"], "left").select(
        *landed.columns, "day", kind.alias("kind"))


def rows_of_each_kind(files: DataFrame, compared: DataFrame) -> DataFrame:
    """Per input file, also one without rows: its rows, and how many are of each kind."""
    kind = F.col("kind")
    counts = compared.groupBy(landing.FILE_PATH).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(kind == "dropped").alias("dropped_rows"),
        F.count_if(kind == "new").alias("new_rows"), F.count_if(kind == "same").alias("same_rows"),
        F.count_if(kind == "conflicting").alias("conflict_rows"))
    return landing.input_files(files).select(landing.FILE_PATH).join(
        counts, landing.FILE_PATH, "left").na.fill(0)
