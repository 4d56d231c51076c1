"""Sketches, samples, models, neighbourhoods and the generator, checked against
brute force, exact answers or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from climetric.functions.geo import EARTH_RADIUS_KM
from climetric.operators import cleaning, geo, models, sketches, summary, synthetic, timeseries
from climetric.plans import analytics
from climetric.sources import tables


def _haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module")
def made_up_places(spark):
    # Made-up registry: clusters of nearby cities, some near a pole and across
    # the 180th meridian, where grid cells in degrees would fail.
    rng = random.Random(7)
    rows = []
    centres = [(10.0, 70.0), (89.9, 0.0), (0.0, 179.9), (-45.0, -60.0), (30.0, 70.3)]
    for c, (lat, lon) in enumerate(centres):
        for i in range(12):
            la = max(-90.0, min(90.0, lat + rng.uniform(-0.4, 0.4)))
            lo = lon + rng.uniform(-0.6, 0.6)
            lo = (lo + 180.0) % 360.0 - 180.0
            rows.append((f"P{c}-{i:02d}", "XX", la, lo, None, 0.0, None))
    return spark.createDataFrame(
        rows, "City string, state_code string, latitude double, longitude double, "
              "elevation_m int, temp_offset double, opened_on date")


def test_nearby_pairs_equal_brute_force(made_up_places):
    pts = {r.City: (r.latitude, r.longitude) for r in made_up_places.collect()}
    for radius in (10.0, 50.0, 120.0):
        expected = {(a, b) for a in pts for b in pts
                    if a < b and _haversine(pts[a], pts[b]) <= radius}
        got = {(r.CityA, r.CityB) for r in geo.nearby_city_pairs(made_up_places, radius).collect()}
        assert got == expected, radius


def test_regions_equal_connected_components(made_up_places):
    pts = {r.City: (r.latitude, r.longitude) for r in made_up_places.collect()}
    parent = {c: c for c in pts}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c
    for a in pts:
        for b in pts:
            if a < b and _haversine(pts[a], pts[b]) <= 50.0:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for c in pts:
        members.setdefault(find(c), []).append(c)
    expected = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r.City: (r.RegionId, r.region_size)
           for r in geo.station_regions(made_up_places, 50.0).collect()}
    assert got == expected


def test_approx_quantiles_are_actual_values_with_small_rank_error(spark, sf001):
    kept = cleaning.kept_observations(tables.readings(spark, sf001))
    approx = {(r.Year, r.Month, r.City): r for r in sketches.approx_monthly_quantiles(kept).collect()}
    values = {}
    for r in kept.where(F.col("Temperature").isNotNull() & ~F.isnan("Temperature")) \
                 .select("Year", "Month", "City", "Temperature").collect():
        values.setdefault((r.Year, r.Month, r.City), []).append(r.Temperature)
    assert set(approx) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[key].n == n
        for q, got in ((0.5, approx[key].P50), (0.9, approx[key].P90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_approx_city_counts_within_five_percent(spark, sf001):
    kept = cleaning.kept_observations(tables.readings(spark, sf001))
    exact = {r.Date: (r.c, r.n) for r in kept.groupBy("Date").agg(
        F.countDistinct("City").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    for r in sketches.approx_daily_city_count(kept).collect():
        c, n = exact[r.Date]
        assert abs(r.Cities - c) <= 0.05 * c and r.rows == n


def test_stratified_sample_is_reproducible_and_balanced(spark, sf001):
    one = analytics.stratified_reading_sample(spark, sf001, fraction=0.05, seed=3)
    two = analytics.stratified_reading_sample(spark, sf001, fraction=0.05, seed=3)
    assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))
    sizes = {r.City: r.n for r in tables.readings(spark, sf001).groupBy("City")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.City: r.n for r in one.groupBy("City").agg(F.count(F.lit(1)).alias("n")).collect()}
    for city, n in sizes.items():
        k = kept.get(city, 0)
        assert abs(k - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1, city


def test_sample_does_not_depend_on_storage(spark):
    df = spark.createDataFrame([(i % 40, "a") for i in range(4000)], "n int, t string")
    one = sketches.stratified_sample(df.coalesce(1), 0.1, seed=5).collect()
    two = sketches.stratified_sample(df.repartition(7), 0.1, seed=5).collect()
    assert sorted(one) == sorted(two) and 300 < len(one) < 500
    # Equal rows are drawn one by one, so nearly every value keeps some of its copies.
    assert len(set(one)) > 35


def test_impossible_values_are_flagged(spark):
    # Made-up readings: a steady city with planted sensor faults.
    rows = [("A", dt.date(2020, 1, 1 + i % 28), 1, 10.0 + i % 3, 0.0, 50.0, 5.0, 1000.0) for i in range(200)]
    rows += [("A", dt.date(2020, 1, 5), 1, 999.9, 0.0, 50.0, 5.0, 1000.0),
             ("A", dt.date(2020, 1, 6), 1, 10.0, 0.0, -1.0, 5.0, 1000.0),
             ("A", dt.date(2020, 1, 7), 1, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "City string, Date date, Month int, Temperature double, Rainfall double, "
                                     "Humidity double, WindSpeed double, Pressure double")
    scored = models.reading_anomaly_scores(df).collect()
    assert sorted((r.Temperature, r.Humidity) for r in scored if r.flagged) == [(10.0, -1.0), (999.9, 50.0)]
    assert all(r.flagged is not None for r in scored)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_the_calendar_month_mean(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    clean = cleaning.clean_observations(tables.readings(spark, folder))
    monthly = summary.monthly_summary(clean)
    forecast = models.temperature_forecast(monthly)
    assert forecast.where(F.col("Forecast").isNull()).count() == 0
    errors = models.forecast_errors(monthly, forecast).first()
    assert errors.forecast_mae <= errors.baseline_mae


def test_humidity_model_learns_from_other_measures(spark):
    # Made up: humidity follows rain, the month and the city; temperature goes with the month only.
    draw = random.Random(5)
    rows = []
    for i in range(6000):
        month, city, rain = 1 + i % 12, f"c{i % 7}", draw.choice([None, 0.0, 4.0, 35.0])
        humidity = 50 + 10 * (month > 6) + 2 * (i % 7) + (rain or 0) / 2 + draw.gauss(0, 2)
        rows.append((city, dt.date(2020, month, 1 + i % 28), 20.0 + month, rain, humidity, month))
    kept = spark.createDataFrame(
        rows, "City string, Date date, Temperature double, Rainfall double, Humidity double, Month int")
    errors = models.humidity_model_errors(kept).first()
    assert errors.model_mae < 2.5 < 6 < errors.baseline_mae


def test_humidity_model_without_known_rows(spark):
    kept = spark.createDataFrame([("a", dt.date(2020, 1, 1), None, 1)],
                                 "City string, Date date, Humidity double, Month int")
    assert [r.PredictedHumidity for r in models.humidity_model_imputation(kept).collect()] == [50.0]


def test_humidity_model_beats_the_city_mean(spark, data_root):
    kept = cleaning.kept_observations(tables.readings(spark, f"{data_root}/sf0.1"))
    errors = models.humidity_model_errors(kept, seed=42).first()
    assert errors.model_mae < errors.baseline_mae
    predicted = models.humidity_model_imputation(kept)
    assert predicted.count() == kept.where(F.col("Humidity").isNull()).count()
    assert predicted.where(~F.col("PredictedHumidity").between(0, 100)).count() == 0


def test_clusters_are_a_fixed_point(spark, data_root):
    # Made-up normals for 20 cities with four clear climates.
    rng = random.Random(3)
    rows = []
    for c in range(20):
        base, rain = [(5, 1), (15, 4), (25, 2), (30, 9)][c % 4]
        for m in range(1, 13):
            rows.append((f"K{c:02d}", m, base + rng.uniform(-1, 1) + 5 * math.sin(m),
                         rain + rng.uniform(-0.5, 0.5), 50.0, 10))
    climatology = spark.createDataFrame(
        rows, "City string, Month int, NormTemperature double, NormRainfall double, "
              "NormHumidity double, years bigint")
    k = 4
    labels = {r.City: r.Cluster for r in models.climate_clusters(climatology, k=k).collect()}
    assert set(labels.values()) == set(range(k))
    vectors = {r.City: list(r.features) for r in models.climate_vectors(climatology).collect()}
    means = {}
    for j in range(k):
        pts = [vectors[c] for c in vectors if labels[c] == j]
        means[j] = [sum(x) / len(pts) for x in zip(*pts)]
    for c, v in vectors.items():
        d = {j: sum((a - b) ** 2 for a, b in zip(v, means[j])) for j in means}
        assert d[labels[c]] <= min(d.values()) + 1e-9


def test_generator_is_reproducible_and_has_the_stated_shape(spark):
    places = spark.createDataFrame(
        [("Alpha", 7.0), ("Beta", -2.0)], "City string, temp_offset double")
    start, end = dt.date(2020, 1, 1), dt.date(2023, 12, 31)
    one = synthetic.synthetic_weather(places, seed=42, start=start, end=end)
    two = synthetic.synthetic_weather(places.repartition(3), seed=42, start=start, end=end)
    days = (end - start).days + 1
    assert one.count() == 2 * days
    assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))
    stats = one.withColumn("d", F.to_date("Date")).groupBy("City").agg(
        F.avg(F.col("Temperature") - synthetic.seasonal_baseline(F.col("d"))).alias("off"),
        F.avg(F.col("Temperature").isNull().cast("int")).alias("tn"),
        F.avg(F.when(F.month("d").between(6, 9), F.col("Rainfall"))).alias("wet"),
        F.avg(F.when(~F.month("d").between(6, 9), F.col("Rainfall"))).alias("dry"),
        F.min("Humidity").alias("hmin"), F.max("Humidity").alias("hmax"),
        F.min("WindSpeed").alias("wmin")).collect()
    offsets = {"Alpha": 7.0, "Beta": -2.0}
    for r in stats:
        assert abs(r.off - offsets[r.City]) < 0.3
        assert abs(r.tn - 0.02) < 0.01
        assert abs(r.wet - 5.0) < 0.75 and abs(r.dry - 0.5) < 0.075
        assert r.hmin >= 30 and r.hmax <= 95 and r.wmin >= 0


def test_sample_data_bootstrap_meets_its_checks(spark, sf001, workdir):
    from climetric.plans import jobs
    places = tables.places(spark, sf001)
    out = f"{workdir}/sample"
    generated = jobs.bootstrap_sample_data(places, out, seed=42)
    n_places = places.count()
    assert generated.count() == n_places * 9497
    assert generated.select("City", "Date").distinct().count() == n_places * 9497
    per_city = (generated.withColumn("d", F.to_date("Date")).join(places, "City")
                .groupBy("City").agg(
                    F.avg(F.col("Temperature") - synthetic.seasonal_baseline(F.col("d"))
                          - F.col("temp_offset")).alias("dev"),
                    *[F.avg(F.col(m).isNull().cast("int")).alias("null_" + m)
                      for m in ("Temperature", "Rainfall", "Humidity")],
                    F.avg(F.when(F.month("d").between(6, 9), F.col("Rainfall"))).alias("wet"),
                    F.avg(F.when(~F.month("d").between(6, 9), F.col("Rainfall"))).alias("dry"))
                .collect())
    for r in per_city:
        assert abs(r.dev) <= 0.2
        for m in ("Temperature", "Rainfall", "Humidity"):
            assert abs(r["null_" + m] - 0.02) <= 0.006
        assert abs(r.wet - 5.0) <= 0.5 and abs(r.dry - 0.5) <= 0.05
    written = spark.read.option("header", "true").csv(out)
    assert written.count() == n_places * 9497


def test_latest_reading_equals_brute_force(spark, sf001):
    from climetric.operators import quality
    raw = tables.readings(spark, sf001)
    got = {(r.City, r.Date): (r.loaded_at, r.rows)
           for r in quality.latest_reading_per_city_day(raw).collect()}
    expected = {}
    for r in cleaning.kept_observations(raw, extra=("loaded_at",)).collect():
        key = (r.City, r.Date)
        latest, rows = expected.get(key, (None, 0))
        expected[key] = (r.loaded_at if latest is None or r.loaded_at > latest else latest, rows + 1)
    assert got == expected


def test_records_keep_the_earliest_year_of_a_tie(spark):
    # Made-up readings of one calendar day; 99.0 is implausible.
    rows = [("A", dt.date(y, 3, 4), 3, y, t) for y, t in
            [(2001, 20.0), (2001, 5.0), (2003, 20.0), (2000, 5.0), (2002, 99.0), (2004, None), (1999, math.nan)]]
    kept = spark.createDataFrame(rows, "City string, Date date, Month int, Year int, Temperature double")
    found = timeseries.daily_records(kept).collect()
    assert [tuple(r) for r in found] == [("A", 3, 4, 20.0, 2001, 5.0, 2000)]


def test_decomposition_recovers_a_made_up_season(spark):
    days = [dt.date(2001, 1, 1) + dt.timedelta(i) for i in range(365 * 5 + 1)]
    wave = [8 * math.cos(2 * math.pi * d.timetuple().tm_yday / 365) for d in days]
    rows = [("A", d, 15.0 + w) for d, w in zip(days, wave)] + [("A", days[0], 500.0)]
    parts = models.seasonal_decomposition(
        spark.createDataFrame(rows, "City string, Date date, Temperature double")).collect()
    expected = dict(zip(days, wave))
    assert len(parts) == len(days)
    for r in parts:
        assert math.isclose(r.Trend + r.Seasonal + r.Remainder, r.Temperature, abs_tol=1e-9)
        if 2002 <= r.Date.year <= 2004:
            assert abs(r.Trend - 15) < 0.1 and abs(r.Seasonal - expected[r.Date]) < 2


def test_fill_spreads_along_a_chain_of_cities(spark):
    # Made-up cities 33 km apart in a line, and one far away; only the first has a value.
    places = spark.createDataFrame([(f"C{i}", 0.0, 0.3 * i) for i in range(5)] + [("Far", 60.0, 0.0)],
                                   "City string, latitude double, longitude double")
    rows = [(f"C{i}", "2020-01-01", 7.0 if i == 0 else None) for i in range(5)] + [("Far", "2020-01-01", None)]
    raw = spark.createDataFrame(rows, "City string, Date string, Temperature double")
    for measure in ("Rainfall", "Humidity", "WindSpeed", "Pressure"):
        raw = raw.withColumn(measure, F.lit(None).cast("double"))
    found = {r.City: (r.Temperature, r.filled_round) for r in geo.iterative_neighbor_fill(raw, places).collect()}
    assert found == {**{f"C{i}": (7.0, i) for i in range(5)}, "Far": (None, None)}


def test_a_key_without_an_offset_fails(spark):
    values = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "k string, v double")
    offsets = spark.createDataFrame([("A", 0.5)], "k string, o double")
    known = synthetic.apply_key_offset(values.where("k = 'A'"), offsets, "k", "v", "o").collect()
    assert [tuple(r) for r in known] == [("A", 1.5)]
    with pytest.raises(Exception, match="no offset for key: B"):
        synthetic.apply_key_offset(values, offsets, "k", "v", "o").collect()
