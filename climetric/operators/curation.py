"""Curated observations: repair what can be read, set the rest apart.

Names and dates are repaired against the registry and the calendar, impossible
values are removed and re-sent rows count once. Registry names are matched on
distinct names only, so the raw rows are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.functions.dates import repair_observation_date
from climetric.functions.text import name_key
from climetric.operators.cleaning import attach_group_stat
from climetric.operators.quality import utc_day
from climetric.schema import (
    CITY, DATE, LOADED_AT, MEASURES, PLAUSIBLE_RANGES, READINGS_COLUMNS, SOURCE_FILE,
)
from climetric.session import materialize

# Letters of a name for every letter that may be wrong in it.
LETTERS_PER_EDIT = 5


def plausible(measure: str, ranges: dict[str, tuple[float, float]] = PLAUSIBLE_RANGES) -> Column:
    """The measure where it lies in its inclusive range, else null; NaN is out of range."""
    low, high = ranges[measure]
    return F.when(~F.isnan(measure) & F.col(measure).between(F.lit(low), F.lit(high)), F.col(measure))


def registry_names(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Every city name in the readings that the registry knows: City and ``registered``.

    A name is known when the registry has it, or has one that differs only by case,
    spacing or Unicode form (the smallest of several).
    """
    names = raw.where(F.col(CITY).isNotNull()).select(CITY).distinct()
    keyed = (places.select(CITY, name_key(F.col(CITY)).alias("__key"))
             .groupBy("__key").agg(F.min(CITY).alias("__alike")))
    exact = places.select(CITY).distinct().withColumn("__exact", F.lit(True))
    return (names.withColumn("__key", name_key(F.col(CITY))).join(keyed, "__key")
            .join(exact, CITY, "left")
            .select(CITY, F.when(F.col("__exact"), F.col(CITY)).otherwise(F.col("__alike"))
                    .alias("registered")))


def judge_rows(raw: DataFrame, places: DataFrame) -> DataFrame:
    """The raw rows with ``registered`` (city) and ``day``; see ``accepted``."""
    day = repair_observation_date(F.col(DATE))
    named = attach_group_stat(raw.select(*READINGS_COLUMNS), registry_names(raw, places), [CITY])
    return named.select(*READINGS_COLUMNS, "registered", day.alias("day"))


def accepted() -> Column:
    """Whether a judged row has a registered city and a real day no later than its load."""
    return F.coalesce(F.col("registered").isNotNull() & (F.col("day") <= utc_day(F.col(LOADED_AT))),
                      F.lit(False))


def curated_days(judged: DataFrame, places: DataFrame) -> DataFrame:
    """One row per registered city and day of the accepted rows.

    Accepted rows equal in city, day, file and measures are one reading, however often
    they were sent: ``readings`` counts readings, ``rows_received`` the raw rows behind them.
    Measures are means over the readings; gaps stay null.
    """
    readings = (judged.where(accepted())
                .select(F.col("registered").alias(CITY), F.col("day").alias(DATE), SOURCE_FILE,
                        *[plausible(m).alias(m) for m in MEASURES])
                .groupBy(CITY, DATE, SOURCE_FILE, *MEASURES)
                .agg(F.count(F.lit(1)).alias("__copies")))
    days = readings.groupBy(CITY, DATE).agg(
        *[F.avg(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("readings"),
        F.sum("__copies").cast("bigint").alias("rows_received"))
    return (days.join(places.select(CITY, "state_code"), CITY, "left")
            .select(CITY, DATE, "state_code", *MEASURES, "readings", "rows_received"))


def rejected(judged: DataFrame) -> DataFrame:
    """The raw rows that were not accepted, unchanged, each with its reason."""
    reason = (F.when(F.col(CITY).isNull(), "missing_city")
              .when(F.col("registered").isNull(), "unknown_city")
              .when(F.col(DATE).isNull(), "missing_date")
              .when(F.col("day").isNull(), "unreadable_date").otherwise("future_date"))
    return judged.where(~accepted()).select(*READINGS_COLUMNS, reason.alias("reason"))


def _pieces(length: Column, letters_per_edit: int) -> Column:
    """Where a registry name of this length is cut: one piece more than it may have edits.

    A near name is at most e edits away, where letters_per_edit * e <= length + e, since the
    longer of two names is at most e letters longer.
    """
    count = F.floor(length / F.lit(letters_per_edit - 1)) + 1
    return F.transform(F.sequence(F.lit(0).cast("long"), count - 1), lambda i: F.struct(
        i.alias("piece"), (F.floor(i * length / count) + 1).cast("int").alias("begin"),
        (F.floor((i + 1) * length / count) - F.floor(i * length / count)).cast("int").alias("size")))


def misspelt_city_names(raw: DataFrame, places: DataFrame,
                        letters_per_edit: int = LETTERS_PER_EDIT) -> DataFrame:
    """The registry cities nearest to every name key that the registry lacks.

    Columns: city_key, rows, edits (insertions, deletions and replacements to the nearest
    registered name; null if none is near) and candidates, every city at that distance. Two
    names are near when ``letters_per_edit`` times their distance is at most the longer length.

    Names are not compared all with all. A registered name is cut into one piece more than
    it may have edits, so one piece stands unedited in every near name, moved by at most the
    number of edits; only names that share such a piece are compared.
    """
    if letters_per_edit < 2:
        raise ValueError("letters_per_edit must be at least 2")
    registry = materialize(places.select(CITY, name_key(F.col(CITY)).alias("known")), "registry-keys")
    names = (raw.where(F.col(CITY).isNotNull()).groupBy(CITY).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("city_key", name_key(F.col(CITY)))
             .groupBy("city_key").agg(F.sum("rows").cast("bigint").alias("rows")))
    unknown = materialize(names.join(registry, F.col("city_key") == F.col("known"), "left_anti"),
                          "unknown-names")

    size = F.length("known")
    known = registry.select("known").distinct().select(
        "known", size.alias("length"), F.inline(_pieces(size, letters_per_edit))).select(
        "known", "length", "piece", F.expr("substring(known, begin, size)").alias("text"))
    # The unknown names are cut for every length that the registry has (a short list).
    lengths = registry.select(size.alias("length")).distinct()
    longer = F.greatest(F.length("city_key"), F.col("length"))
    edits = F.floor(longer / F.lit(letters_per_edit)).cast("int")
    cut = (unknown.select("city_key").join(
        F.broadcast(lengths), F.abs(F.length("city_key") - F.col("length")) * letters_per_edit <= longer)
        .select("city_key", "length", edits.alias("most"), F.inline(_pieces(F.col("length"), letters_per_edit)))
        .select("*", F.explode(F.sequence(F.greatest(F.lit(1), F.col("begin") - F.col("most")),
                                          F.col("begin") + F.col("most"))).alias("at"))
        .where(F.col("at") + F.col("size") - 1 <= F.length("city_key"))
        .select("city_key", "length", "piece", F.expr("substring(city_key, at, size)").alias("text"))
        .distinct())
    pairs = cut.join(known, ["length", "piece", "text"]).select("city_key", "known").distinct()
    distance = F.levenshtein("city_key", "known")
    near = (pairs.withColumn("edits", distance)
            .where(F.col("edits") * letters_per_edit <= F.greatest(F.length("city_key"), F.length("known"))))
    best = near.groupBy("city_key").agg(F.min("edits").alias("edits"))
    found = (near.join(best, ["city_key", "edits"]).join(registry, "known")
             .groupBy("city_key", "edits").agg(F.array_sort(F.collect_set(CITY)).alias("candidates")))
    return (unknown.join(found, "city_key", "left")
            .select("city_key", "rows", "edits",
                    F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates")))
