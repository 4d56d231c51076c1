"""Cleaning: parse dates, drop unusable rows, fill gaps with per-city means.

The clean table is built from two passes over the raw rows: one aggregate that
computes each city's means (partial aggregation on the map side, so a city that
carries a third of all rows costs no more than any other), and one pass that
attaches those means and fills the gaps. The means table has one row per
distinct city; it is materialised in the checkpoint folder, its row count is
checked, and only then is it broadcast. Above the limit the join falls back to
a shuffle join, where adaptive execution splits a hot city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from climetric.functions.dates import parse_observation_date
from climetric.schema import (
    CITY, CLEAN_COLUMNS, DATE, MEASURES, MONTH, READINGS_COLUMNS, YEAR,
)
from climetric.session import materialize_measured

# Most group rows, and most bytes of them, that are broadcast to every executor.
BROADCAST_ROW_LIMIT = 500_000
BROADCAST_BYTE_LIMIT = 200_000_000


def parse_date(df: DataFrame, column: str = DATE, out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) the date text with a date; bad text becomes null."""
    return df.withColumn(out or column, parse_observation_date(F.col(column)))


def drop_missing_keys(df: DataFrame, keys: Sequence[str] = (DATE, CITY)) -> DataFrame:
    """Keep the rows whose keys are all non-null; the only row filter of cleaning."""
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def calendar_parts(df: DataFrame, date: str = DATE) -> DataFrame:
    """Add integer ``Year`` and ``Month`` (1 to 12) from a date column."""
    return df.withColumns({YEAR: F.year(date), MONTH: F.month(date)})


def kept_observations(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows whose date parses and whose city is present, before any filling.

    Columns: City, Date (a date), the measures present, Year, Month, then
    ``extra`` raw columns such as source_file or loaded_at.
    """
    measures = [m for m in MEASURES if m in raw.columns]
    parsed = drop_missing_keys(parse_date(raw))
    return calendar_parts(parsed).select(CITY, DATE, *measures, YEAR, MONTH, *extra)


def group_means(df: DataFrame, keys: Sequence[str] = (CITY,),
                measures: Sequence[str] = MEASURES, prefix: str = "mean_") -> DataFrame:
    """Mean of each measure per group, ignoring nulls; NaN spreads; plus the row count."""
    return df.groupBy(*keys).agg(
        *[F.avg(m).alias(prefix + m) for m in measures],
        F.count(F.lit(1)).alias("rows"),
    )


def attach_group_stat(df: DataFrame, stats: DataFrame, keys: Sequence[str],
                      max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
                      how: str = "left", null_safe: bool = False) -> DataFrame:
    """Many-to-one join (left by default) of rows to their group's statistics.

    ``stats`` is computed once into the checkpoint folder; it is broadcast only
    when it has at most ``max_broadcast_rows`` rows and ``BROADCAST_BYTE_LIMIT``
    bytes. Otherwise both sides
    are shuffled on the keys and adaptive execution splits skewed keys. With
    ``null_safe`` a null key matches a null key.
    """
    stats, rows, size = materialize_measured(stats, "group-stats")
    if rows <= max_broadcast_rows and size <= BROADCAST_BYTE_LIMIT:
        stats = F.broadcast(stats)
    if not null_safe:
        return df.join(stats, list(keys), how)
    renamed = stats.select(*[F.col(c).alias("__key_" + c) if c in keys else F.col(c)
                             for c in stats.columns])
    cond = [df[k].eqNullSafe(renamed["__key_" + k]) for k in keys]
    return df.join(renamed, cond, how).drop(*["__key_" + k for k in keys])


def semi_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str],
                   max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``df`` whose keys occur in ``keys_df``; the key set is materialised,
    counted and broadcast when small, so the rows are not shuffled."""
    key_set, rows, size = materialize_measured(keys_df.select(*keys).distinct(), "key-set")
    if rows <= max_broadcast_rows and size <= BROADCAST_BYTE_LIMIT:
        key_set = F.broadcast(key_set)
    return df.join(key_set, list(keys), "left_semi")


def spread_by_content(df: DataFrame) -> DataFrame:
    """The same rows in partitions of even size, equal rows together.

    An aggregate over whole rows keeps each different row in memory. After this it holds one
    such partition at a time, not all that a large file part unpacks to. Adaptive execution
    splits the partition of a row that repeats very often.
    """
    hashed = df.withColumn("__content", F.xxhash64(*df.columns))
    return hashed.hint("rebalance", "__content").drop("__content")


def fill_from_fallback(df: DataFrame, column: str, fallback: str) -> DataFrame:
    """Replace nulls (not NaN) of ``column`` with ``fallback``, then drop ``fallback``."""
    return df.withColumn(column, F.coalesce(F.col(column), F.col(fallback))).drop(fallback)


def impute_group_mean(df: DataFrame, keys: Sequence[str] = (CITY,),
                      measures: Sequence[str] = MEASURES,
                      max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
                      stats_source: DataFrame | None = None) -> DataFrame:
    """Fill nulls in each measure with its group's mean over all rows of the group.

    ``stats_source`` (default ``df``) is the plan the means are computed from;
    it must hold the same rows, and may carry an observation of the scan.
    """
    present = [m for m in measures if m in df.columns]
    source = df if stats_source is None else stats_source
    means = group_means(source, keys, present, prefix="__mean_").drop("rows")
    joined = attach_group_stat(df, means, keys, max_broadcast_rows)
    filled = joined.withColumns(
        {m: F.coalesce(F.col(m), F.col("__mean_" + m)) for m in present})
    return filled.select(*df.columns)


def stage_count_columns() -> list[Column]:
    """Aggregates counting rows read and rows kept by cleaning, for ``observe``."""
    parsed = parse_observation_date(F.col(DATE))
    return [F.count(F.lit(1)).alias("rows_read"),
            F.count_if(parsed.isNotNull() & F.col(CITY).isNotNull()).alias("rows_kept")]


def clean_observations(raw: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
                       extra: Sequence[str] = (),
                       observation: Observation | None = None) -> DataFrame:
    """The clean table: parsed dates, unusable rows dropped, Year and Month, gaps filled.

    Dropping happens before the means are taken, so a dropped row never
    influences a fill. NaN is not a gap: it is kept and spreads to its city's mean.
    With an ``observation``, the pass that computes the means also counts the
    rows read and kept (see ``stage_count_columns``), at no extra scan.
    """
    kept = kept_observations(raw, extra)
    source = None
    if observation is not None:
        source = kept_observations(raw.observe(observation, *stage_count_columns()), extra)
    filled = impute_group_mean(kept, (CITY,), MEASURES, max_broadcast_rows, source)
    return filled.select(*CLEAN_COLUMNS, *extra)


def city_measure_means(raw: DataFrame) -> DataFrame:
    """Each city's mean of every measure over its kept history, and its kept rows."""
    kept = kept_observations(raw)
    return group_means(kept, (CITY,), MEASURES, prefix="__").select(
        CITY,
        F.col("__Temperature").alias("mean_temperature"),
        F.col("__Rainfall").alias("mean_rainfall"),
        F.col("__Humidity").alias("mean_humidity"),
        F.col("__WindSpeed").alias("mean_wind_speed"),
        F.col("__Pressure").alias("mean_pressure"),
        "rows",
    )


def _drop_reason(parsed_date: Column) -> Column:
    return (
        F.when(F.col(DATE).isNull(), F.lit("missing_date"))
        .when(parsed_date.isNull(), F.lit("unparseable_date"))
        .when(F.col(CITY).isNull(), F.lit("missing_city"))
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, unchanged, each with the reason it was dropped."""
    reason = _drop_reason(parse_observation_date(F.col(DATE)))
    return (raw.select(*READINGS_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def stage_row_counts(raw: DataFrame) -> DataFrame:
    """One row: rows read, rows kept, and rows dropped for the date or the city."""
    parsed = parse_observation_date(F.col(DATE))
    return raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(parsed.isNotNull() & F.col(CITY).isNotNull()).alias("rows_kept"),
        F.count_if(parsed.isNull()).alias("rows_dropped_date"),
        F.count_if(parsed.isNotNull() & F.col(CITY).isNull()).alias("rows_dropped_city"),
    )

