"""Models over the observations: forecasts, imputation, clustering, anomaly
scores and seasonal decomposition.

Models are fitted with aggregates over bounded groups (a city and calendar
month, a city's days, k cluster centres); nothing larger than a model's
parameters reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetric.functions.synthetic import keyed_uniform
from climetric.operators.cleaning import attach_group_stat
from climetric.schema import (
    CITY, DATE, HUMIDITY, MEASURES, MONTH, PLAUSIBLE_RANGES, PRESSURE, RAINFALL, READINGS_COLUMNS,
    TEMPERATURE, WIND_SPEED, YEAR,
)
from climetric.session import materialize


def _usable(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.isnan(column)


# Forecast ------------------------------------------------------------------------------------

#: Years before the target year on which the ways to forecast are compared.
BACKTEST_YEARS = 5


def _levels(train: DataFrame) -> DataFrame:
    """Per city and calendar month: mean and median of the monthly means."""
    return train.groupBy(CITY, MONTH).agg(F.avg("AvgTemperature").alias("__mean"),
                                          F.median("AvgTemperature").alias("__median"))


def temperature_forecast(summary: DataFrame, target_year: int = 2024,
                         min_history: int = 24) -> DataFrame:
    """Forecast each city's monthly mean temperature for ``target_year``.

    The forecast is the mean or the median, over the training years, of the city's mean
    temperature in that calendar month: the median resists months distorted by sensor
    codes, the mean is steadier where there are few years. The median is used only if it had
    the smaller error in each of the last ``BACKTEST_YEARS`` training years, forecast from
    the years before them. A month without history falls back to the city's level over all training months. Only
    cities with at least ``min_history`` earlier months, and target months whose actual mean
    is not NaN, are forecast.
    """
    history = summary.where(F.col(YEAR) < target_year)
    eligible = (history.groupBy(CITY).agg(F.count(F.lit(1)).alias("__months"))
                .where(F.col("__months") >= min_history).select(CITY))
    train = materialize(history.where(_usable("AvgTemperature")), "forecast-history")
    recent = F.col(YEAR) >= target_year - BACKTEST_YEARS
    error = {x: F.avg(F.abs(F.col("AvgTemperature") - F.col(x))) for x in ("__mean", "__median")}
    steady = (train.where(recent).join(_levels(train.where(~recent)), [CITY, MONTH]).groupBy(YEAR)
              .agg((error["__median"] < error["__mean"]).alias("better")).agg(F.min("better")).first()[0])
    best = "__median" if steady else "__mean"
    by_month = _levels(train).select(CITY, MONTH, F.col(best).alias("__m"))
    by_city = train.groupBy(CITY).agg(F.median("AvgTemperature").alias("__c"))
    targets = (summary.where((F.col(YEAR) == target_year) & ~F.isnan("AvgTemperature"))
               .select(CITY, MONTH).distinct()
               .join(eligible, CITY, "left_semi"))
    return (targets.join(by_month, [CITY, MONTH], "left").join(by_city, CITY, "left")
            .select(CITY, MONTH, F.coalesce("__m", "__c").alias("Forecast")))


def forecast_errors(summary: DataFrame, forecast: DataFrame, target_year: int = 2024) -> DataFrame:
    """Mean absolute error of the forecast and of the calendar-month mean baseline."""
    actual = summary.where(F.col(YEAR) == target_year).select(
        CITY, MONTH, F.col("AvgTemperature").alias("__actual"))
    baseline = (summary.where((F.col(YEAR) < target_year) & _usable("AvgTemperature"))
                .groupBy(CITY, MONTH).agg(F.avg("AvgTemperature").alias("__base")))
    joined = forecast.join(actual, [CITY, MONTH]).join(baseline, [CITY, MONTH], "left")
    return joined.agg(
        F.avg(F.abs(F.col("Forecast") - F.col("__actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("__base") - F.col("__actual"))).alias("baseline_mae"))


# Humidity imputation -------------------------------------------------------------------------

def _known_humidity(kept: DataFrame) -> DataFrame:
    low, high = PLAUSIBLE_RANGES[HUMIDITY]
    return kept.where(_usable(HUMIDITY) & F.col(HUMIDITY).between(low, high))


#: Widths of the classes in which the other measures enter the humidity model.
CLASS_WIDTHS = {TEMPERATURE: 5.0, RAINFALL: 10.0, WIND_SPEED: 10.0, PRESSURE: 10.0}
#: The class of missing and impossible values, beyond those of all possible ones.
UNKNOWN = -1000


def _classes_of_measures(rows: DataFrame) -> dict[str, Column]:
    """The calendar month and the class of each other measure that the rows have. Missing and
    impossible values are one class; zero, as on dry days, is another."""
    classes = {MONTH: F.col(MONTH)}
    for measure, width in CLASS_WIDTHS.items():
        if measure in rows.columns:
            possible = _usable(measure) & F.col(measure).between(*PLAUSIBLE_RANGES[measure])
            classes[measure] = F.when(possible, F.ceil(F.col(measure) / width).cast("int")).otherwise(F.lit(UNKNOWN))
    return classes


def _pooled_effect(sums: dict[str, float], variance: float) -> Callable:
    """The effect of a group as a function of its number of rows and their total.

    It is the departure of the group's mean from that of all rows, shrunk by its sampling
    noise against the spread between groups (analysis of variance). Where groups differ no
    more than chance makes them, every effect is 0. ``sums`` are over all groups: groups,
    rows, squares (of rows), total and between (total squared by rows).
    """
    if sums["groups"] < 2:
        return lambda n, total: total * 0.0
    centre = sums["total"] / sums["rows"]
    between = sums["between"] - sums["total"] * centre
    spread = max(0.0, (between - (sums["groups"] - 1) * variance)
                 / (sums["rows"] - sums["squares"] / sums["rows"]))
    if spread == 0.0:
        return lambda n, total: total * 0.0
    return lambda n, total: (total / n - centre) * (spread / (variance / n + spread))


def _effect(classes: Column, effects: dict[int, float]) -> Column:
    """The effect of a row's class; 0 for a class not seen in training."""
    if not any(effects.values()):
        return F.lit(0.0)
    known = F.create_map(*[F.lit(x) for pair in effects.items() for x in pair])
    return F.coalesce(F.try_element_at(known, classes), F.lit(0.0))


def fit_humidity_model(train: DataFrame) -> dict:
    """Humidity as a level plus effects of the city, the month and the other measures.

    Each effect is fitted to what the ones before it leave unexplained, so measures that
    go together are not counted twice. Effects that chance could explain shrink towards
    zero. The level is a median, since the error measure is absolute.
    """
    whole = train.agg(F.avg(HUMIDITY).alias("mean"), F.var_samp(HUMIDITY).alias("variance")).first()
    if whole["mean"] is None:
        return {"level": 50.0, "city": train.select(CITY, F.lit(0.0).alias("__city_effect")).limit(0),
                "classes": {}}
    mean, variance = whole["mean"], whole["variance"] or 0.0
    rest = F.col(HUMIDITY) - F.lit(mean)
    cities = materialize(train.groupBy(CITY).agg(F.count(F.lit(1)).alias("__n"), F.sum(rest).alias("__total")),
                         "humidity-cities")
    n, total = F.col("__n"), F.col("__total")
    sums = cities.agg(F.count(F.lit(1)).alias("groups"), F.sum(n).alias("rows"),
                      F.sum(n.cast("double") * n).alias("squares"), F.sum(total).alias("total"),
                      F.sum(total * total / n).alias("between")).first().asDict()
    city_effect = _pooled_effect(sums, variance)(n, total).alias("__city_effect")
    model = {"level": 0.0, "classes": {}, "city": cities.select(CITY, city_effect)}
    # Rows of one month and like measures are one cell, so later effects need no further scan.
    classes = _classes_of_measures(train)
    cells = materialize(
        attach_group_stat(train, model["city"], [CITY])
        .groupBy(*[c.alias(f"__{name}") for name, c in classes.items()])
        .agg(F.count(F.lit(1)).alias("__n"), F.sum(rest - F.col("__city_effect")).alias("__total")),
        "humidity-cells")
    for name in classes:
        key = F.col(f"__{name}")
        # At most some hundred classes, whatever the number of rows.
        groups = cells.groupBy(key).agg(F.sum(n), F.sum(total)).collect()
        effect = _pooled_effect({
            "groups": len(groups), "rows": sum(n for _, n, _ in groups), "squares": sum(n * n for _, n, _ in groups),
            "total": sum(t for *_, t in groups), "between": sum(t * t / n for _, n, t in groups)}, variance)
        effects = {value: effect(n, total) for value, n, total in groups}
        model["classes"][name] = effects
        cells = cells.withColumn("__total", total - n * _effect(key, effects))
    explained = _explained(train, model)
    model["level"] = explained.agg(
        F.percentile_approx(F.col(HUMIDITY) - F.col("__explained"), 0.5, 10_000).alias("level")).first()["level"]
    return model


def _explained(rows: DataFrame, model: dict) -> DataFrame:
    """Rows with ``__explained``, the sum of their effects."""
    total = F.coalesce("__city_effect", F.lit(0.0))
    for name, classes in _classes_of_measures(rows).items():
        total = total + _effect(classes, model["classes"].get(name, {}))
    return attach_group_stat(rows, model["city"], [CITY]).withColumn("__explained", total).drop("__city_effect")


def predict_humidity(rows: DataFrame, model: dict) -> DataFrame:
    """Rows with ``PredictedHumidity``: the model's level and the effects of the row's city,
    month and other measures, within the possible range."""
    low, high = PLAUSIBLE_RANGES[HUMIDITY]
    level = F.lit(model["level"]) + F.col("__explained")
    return (_explained(rows, model)
            .withColumn("PredictedHumidity", F.least(F.lit(high), F.greatest(F.lit(low), level)))
            .drop("__explained"))


def split_training_rows(kept: DataFrame, seed: int = 42, train_share: float = 0.8
                        ) -> tuple[DataFrame, DataFrame]:
    """A seeded split of the rows with known humidity into training and held-out rows.

    The rows are stored once, since fitting scans them several times.
    """
    known = _known_humidity(kept)
    u = keyed_uniform(seed, [F.col(c) for c in known.columns], "humidity-split")
    flagged = materialize(known.withColumn("__train", u < F.lit(train_share)), "known-humidity")
    return (flagged.where("__train").drop("__train"),
            flagged.where(~F.col("__train")).drop("__train"))


def humidity_model_imputation(kept: DataFrame, seed: int = 42) -> DataFrame:
    """Predicted humidity for every kept row whose humidity is null."""
    train, _ = split_training_rows(kept, seed)
    model = fit_humidity_model(train)
    return predict_humidity(kept.where(F.col(HUMIDITY).isNull()), model).select(CITY, DATE, "PredictedHumidity")


def humidity_model_errors(kept: DataFrame, seed: int = 42) -> DataFrame:
    """Held-out mean absolute error of the model and of the city's training mean."""
    train, test = split_training_rows(kept, seed)
    model = fit_humidity_model(train)
    city_mean = train.groupBy(CITY).agg(F.avg(HUMIDITY).alias("__mean"))
    scored = predict_humidity(test, model).join(
        city_mean, CITY, "left")
    return scored.agg(
        F.avg(F.abs(F.col("PredictedHumidity") - F.col(HUMIDITY))).alias("model_mae"),
        F.avg(F.abs(F.col("__mean") - F.col(HUMIDITY))).alias("baseline_mae"))


# Clustering ----------------------------------------------------------------------------------

def climate_vectors(climatology: DataFrame) -> DataFrame:
    """One row per city with all 12 months of finite normals: ``features``, the 12
    temperature and 12 rainfall normals standardised across cities (mean 0,
    variance 1; a constant feature becomes 0)."""
    wide = (climatology.groupBy(CITY).pivot(MONTH, list(range(1, 13)))
            .agg(F.first("NormTemperature").alias("t"), F.first("NormRainfall").alias("r")))
    cols = [f"{m}_t" for m in range(1, 13)] + [f"{m}_r" for m in range(1, 13)]
    complete = wide
    for c in cols:
        complete = complete.where(F.col(c).isNotNull() & ~F.isnan(c))
    complete = materialize(complete, "climate-normals")
    stats = complete.agg(*[F.avg(c).alias("mu_" + c) for c in cols],
                         *[F.stddev_pop(c).alias("sd_" + c) for c in cols]).first()
    features = []
    for c in cols:
        mu, sd = stats["mu_" + c], stats["sd_" + c]
        features.append((F.col(c) - F.lit(mu)) / F.lit(sd) if mu is not None and sd
                        else F.lit(0.0))
    return complete.select(CITY, F.array(*features).alias("features"))


def _sq_distance(features: Column, centre: Sequence[float]) -> Column:
    diffs = F.zip_with(features, F.array(*[F.lit(float(x)) for x in centre]),
                       lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def _assign(vectors: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre per row (the lowest index among ties) and its squared distance."""
    dists = [_sq_distance(F.col("features"), c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = F.lit(None).cast("int")
    for j in reversed(range(len(dists))):
        cluster = F.when(dists[j] == best, F.lit(j)).otherwise(cluster)
    return vectors.withColumn("Cluster", cluster).withColumn("__dist", best)


def climate_clusters(climatology: DataFrame, k: int = 6, seed: int = 42,
                     max_iter: int = 100) -> DataFrame:
    """k climate types by Lloyd's algorithm, run to a fixed point.

    Centres start from Spark ML's k-means||. Each round assigns every city to
    its nearest centre and moves the centres to their clusters' means; the loop
    stops when the means equal the centres, so every city is nearest to its own
    cluster's mean. An emptied cluster restarts at the city farthest from its
    centre. Only the k centres (24 numbers each) pass through the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = materialize(climate_vectors(climatology), "climate-vectors")
    n = vectors.count()
    if n == 0:
        return vectors.select(CITY, F.lit(0).alias("Cluster"))
    k_eff = min(k, n)
    model = (KMeans(k=k_eff, seed=seed, maxIter=50, featuresCol="v")
             .fit(vectors.withColumn("v", array_to_vector("features"))))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centres) < k_eff:
        centres.append(list(centres[-1]))
    assigned = materialize(_assign(vectors, centres), "climate-assign")
    for _ in range(max_iter):
        means = (assigned.select("Cluster", F.posexplode("features").alias("__i", "__x"))
                 .groupBy("Cluster", "__i").agg(F.avg("__x").alias("__m")).collect())
        new = [list(c) for c in centres]
        present = set()
        for r in means:
            new[r["Cluster"]][r["__i"]] = float(r["__m"])
            present.add(r["Cluster"])
        empty = [j for j in range(k_eff) if j not in present]
        if empty:
            far = (assigned.orderBy(F.col("__dist").desc(), CITY)
                   .limit(len(empty)).select("features").collect())
            for j, row in zip(empty, far):
                new[j] = [float(x) for x in row["features"]]
        elif all(math.isclose(a, b, rel_tol=0.0, abs_tol=1e-12)
                 for c_old, c_new in zip(centres, new) for a, b in zip(c_old, c_new)):
            break
        centres = new
        assigned = materialize(_assign(vectors, centres), "climate-assign")
    else:
        raise RuntimeError(f"no fixed point within {max_iter} rounds; raise max_iter")
    return assigned.select(CITY, "Cluster")


# Anomaly scores ------------------------------------------------------------------------------

def reading_anomaly_scores(kept_with_source: DataFrame, limit: float = 4.0) -> DataFrame:
    """Score each kept reading by how unusual its measures are for its city and month.

    For each measure, a plausible value's z-score against the (City, Month)
    mean and standard deviation of plausible values; the score is the largest of
    them, without its sign. A value that is NaN or outside its plausible range comes
    from a faulty sensor: it scores twice ``limit`` and is flagged, as is any score
    above ``limit``. A row without measures has no score and is not flagged.
    """
    def plausible(m: str) -> Column:
        low, high = PLAUSIBLE_RANGES[m]
        return F.when(_usable(m) & F.col(m).between(low, high), F.col(m))

    stats = kept_with_source.groupBy(CITY, MONTH).agg(
        *[F.avg(plausible(m)).alias("__mu_" + m) for m in MEASURES],
        *[F.stddev_samp(plausible(m)).alias("__sd_" + m) for m in MEASURES])
    joined = attach_group_stat(kept_with_source, stats, [CITY, MONTH])
    zs = []
    for m in MEASURES:
        z = F.when(F.col("__sd_" + m) > 0,
                   (plausible(m) - F.col("__mu_" + m)) / F.col("__sd_" + m))
        bad = F.col(m).isNotNull() & plausible(m).isNull()
        zs.append(F.when(bad, F.lit(2 * limit)).otherwise(F.abs(z)))
    score = F.greatest(*zs)
    extra = [c for c in READINGS_COLUMNS
             if c in kept_with_source.columns and c not in (CITY, DATE)]
    return joined.select(CITY, DATE, *extra, score.alias("score"),
                         F.coalesce(score > F.lit(limit), F.lit(False)).alias("flagged"))


# Seasonal decomposition ----------------------------------------------------------------------

def seasonal_decomposition(kept: DataFrame, trend_days: int = 365) -> DataFrame:
    """Split each city's daily mean temperature into trend, seasonal and remainder.

    Trend: centred moving mean over ``trend_days`` calendar days. Seasonal: the
    city's mean detrended value for the day of the year, centred to mean zero
    over the year. Remainder: what is left. Plausible values only.
    """
    low, high = PLAUSIBLE_RANGES[TEMPERATURE]
    value = F.when(_usable(TEMPERATURE) & F.col(TEMPERATURE).between(low, high),
                   F.col(TEMPERATURE))
    daily = (kept.groupBy(CITY, DATE).agg(F.avg(value).alias(TEMPERATURE))
             .where(F.col(TEMPERATURE).isNotNull()))
    half = trend_days // 2
    w = Window.partitionBy(CITY).orderBy(F.unix_date(DATE)).rangeBetween(-half, half)
    trended = daily.withColumn("Trend", F.avg(TEMPERATURE).over(w))
    doy = F.dayofyear(DATE)
    seasonal = (trended.groupBy(CITY, doy.alias("__doy"))
                .agg(F.avg(F.col(TEMPERATURE) - F.col("Trend")).alias("__s")))
    centred = seasonal.withColumn(
        "__s", F.col("__s") - F.avg("__s").over(Window.partitionBy(CITY)))
    return (trended.withColumn("__doy", doy).join(centred, [CITY, "__doy"], "left")
            .select(CITY, DATE, TEMPERATURE, "Trend", F.col("__s").alias("Seasonal"),
                    (F.col(TEMPERATURE) - F.col("Trend") - F.col("__s")).alias("Remainder")))

