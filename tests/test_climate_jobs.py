"""Heat events, drought, level breaks, rain maps and the period store."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from climetric.functions.distributions import gamma_cdf
from climetric.operators import cleaning, heat_events, monthly_series, period_store, rain_grid
from climetric.plans import climate
from compare import assert_same

KEPT = "City string, Date date, Temperature double, Rainfall double, Year int, Month int"


@pytest.mark.parametrize("name", ["regional_heat_events", "gridded_daily_rainfall"])
def test_matches_sql(spark, sf0001, name):
    assert_same(getattr(climate, name)(spark, sf0001), getattr(climate, name.upper() + "_SQL"), sf0001)


def test_a_long_chain_of_overlapping_spells_is_one_event(spark):
    # 40 made-up cities in a row, each hot for 5 days that begin 4 days after its neighbour's.
    places = spark.createDataFrame([(f"C{i:02d}", 0.3 * i, 10.0) for i in range(40)],
                                   "City string, latitude double, longitude double")
    first = dt.date(2020, 1, 1)
    rows = [(f"C{i:02d}", first + dt.timedelta(4 * i + d), 36.0 + i / 2, None, 2020, 1)
            for i in range(40) for d in range(5)]
    rows += [("C00", first + dt.timedelta(300 + d), 40.0, None, 2020, 10) for d in range(3)]
    found = heat_events.regional_heat_events(spark.createDataFrame(rows, KEPT), places).collect()
    assert sorted(tuple(r) for r in found) == [
        (first, "C00", first + dt.timedelta(160), 161, 40, 200, 55.5),
        (first + dt.timedelta(300), "C00", first + dt.timedelta(302), 3, 1, 3, 40.0)]


def _gamma_cdf_by_integration(x: float, shape: float, scale: float) -> float:
    """Trapezoids over the density of ln(x), which has no pole."""
    u = np.linspace(math.log(x / scale) - 60 / min(shape, 1), math.log(x / scale), 400_001)
    density = np.exp(shape * u - np.exp(u) - math.lgamma(shape))
    return float(np.sum((density[1:] + density[:-1]) / 2 * np.diff(u)))


@pytest.mark.parametrize("shape", [0.3, 1.0, 7.5, 400.0])
def test_gamma_probability_equals_an_integral(shape):
    x = np.array([0.05, 0.5, 0.9, 1.0, 1.1, 2.0, 6.0]) * shape * 3.0
    found = gamma_cdf(x, np.full(7, shape), np.full(7, 3.0))
    assert np.allclose(found, [_gamma_cdf_by_integration(v, shape, 3.0) for v in x], atol=1e-6)
    # On both sides of the switch to the approximation the results agree.
    a = np.array([0.999e5, 1.001e5])
    below, above = gamma_cdf(a + 200, a, np.ones(2))
    assert abs(below - above) < 1e-3


def test_drought_index_equals_a_plain_calculation(spark, sf001):
    kept = cleaning.kept_observations(spark.read.parquet(f"{sf001}/readings.parquet"))
    found = monthly_series.drought_index(kept).collect()
    months = {(r.City, r.Year * 12 + r.Month - 1): r.value * r.days for r in
              monthly_series.month_values(kept, "Rainfall").withColumn(
                  "days", F.dayofmonth(F.last_day(F.make_date("Year", "Month", F.lit(1))))).collect()}
    totals = {(c, m): v + months[c, m - 1] + months[c, m - 2] for (c, m), v in months.items()
              if (c, m - 1) in months and (c, m - 2) in months}
    expected = {}
    for (city, month), total in totals.items():
        same = [v for (c, m), v in totals.items() if c == city and m % 12 == month % 12]
        wet = [v for v in same if v > 0]
        if len(same) < 8 or len(set(wet)) < 2:
            continue
        mean = sum(wet) / len(wet)
        a = math.log(mean) - sum(map(math.log, wet)) / len(wet)
        shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
        dry = 1 - len(wet) / len(same)
        p = dry + (1 - dry) * (_gamma_cdf_by_integration(total, shape, mean / shape) if total > 0 else 0)
        expected[city, month] = max(-3.0, min(3.0, NormalDist().inv_cdf(min(max(p, 1e-12), 1 - 1e-12))))
    assert len(expected) == len(found) > 100
    for r in found:
        assert abs(r.SPI - expected[r.City, r.Year * 12 + r.Month - 1]) < 1e-4


def _cheapest(y, least, penalty):
    """Every way to cut the series, the best by cost, number and place of cuts."""
    ways = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(y)), k) for k in range(4)):
        edges = [0, *cuts, len(y)]
        if cuts and min(b - a for a, b in zip(edges, edges[1:])) < least:
            continue
        cost = sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
        ways.append((round(cost + penalty * len(cuts), 9), len(cuts), edges[:-1]))
    return min(ways)[2]


def test_level_breaks_equal_the_best_of_all_cuts():
    draw = np.random.default_rng(5)
    for n in (1, 3, 6, 9, 12, 13):
        for penalty in (0.01, 1.0, 5.0):
            y = np.round(draw.normal(size=n) + 3 * (np.arange(n) > n / 2), 1)
            assert monthly_series.best_stretches(y, 3, penalty) == _cheapest(y, 3, penalty)
    # Equally good cuts: the earliest wins.
    assert monthly_series.best_stretches(np.array([0.0, 0, 5, 0, 0]), 2, 0.1) == _cheapest(
        np.array([0.0, 0, 5, 0, 0]), 2, 0.1)


def test_a_planted_jump_is_found_at_its_month(spark):
    rows = []
    for day in (dt.date(2010, 1, 1) + dt.timedelta(i) for i in range(365 * 6)):
        season = 10 * math.sin(day.month / 2) + ((day.toordinal() * 7919) % 11) / 20
        rows.append(("Moved", day, 15 + season + (2.5 if day >= dt.date(2013, 5, 1) else 0), None, day.year, day.month))
        rows.append(("Stays", day, 15 + season, None, day.year, day.month))
    found = {(r.City, r.FirstMonth): r for r in
             monthly_series.temperature_level_breaks(spark.createDataFrame(rows, KEPT)).collect()}
    assert set(found) == {("Moved", dt.date(2010, 1, 1)), ("Moved", dt.date(2013, 5, 1)), ("Stays", dt.date(2010, 1, 1))}
    assert abs(found["Moved", dt.date(2013, 5, 1)].Shift - 2.5) < 0.3
    assert found["Moved", dt.date(2010, 1, 1)].Shift is None


def test_grid_points_equal_a_search_of_the_whole_grid(spark):
    cities = [("Pole", 89.6, 20.0), ("Line", 10.2, 179.9), ("Point", 20.0, 30.0), ("South", -89.9, 0.0)]
    places = spark.createDataFrame(cities, "City string, latitude double, longitude double")
    found = {(r.City, r.Latitude, r.Longitude) for r in rain_grid.grid_points_near(places, 2.0, 300.0).collect()}
    expected = set()
    for city, lat, lon in cities:
        for a, b in itertools.product(np.arange(-90, 91, 2.0), np.arange(-180, 180, 2.0)):
            p, q, d = math.radians(lat), math.radians(a), math.radians(b - lon)
            h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2
            if 2 * 6371 * math.asin(min(1, math.sqrt(h))) <= 300:
                expected.add((city, a, b))
    assert found == expected


def test_period_store_answers_within_its_bounds(spark, sf001, workdir):
    periods = [(200001, 200912), (201503, 201508), (201001, 202412), (190001, 190012)]
    kept = cleaning.kept_observations(spark.read.parquet(f"{sf001}/readings.parquet"))
    places = spark.read.parquet(f"{sf001}/places.parquet")
    answers = climate.period_temperature_store(spark, sf001, periods, workdir).collect()
    month = F.col("Year") * 100 + F.col("Month")
    rows = kept.join(places.select("City", "state_code"), "City", "left").select(
        "state_code", "City", month.alias("m"), "Temperature").toPandas()
    keys = set()
    for first, last in periods:
        keys |= {(s, first, last) for s in rows[rows.m.between(first, last)].state_code.where(lambda x: x.notna(), None)}
    assert {(r.state_code, r.FirstMonth, r.LastMonth) for r in answers} == keys
    for r in answers:
        own = rows[rows.m.between(r.FirstMonth, r.LastMonth)
                   & (rows.state_code.isna() if r.state_code is None else rows.state_code == r.state_code)]
        values = np.sort(own.Temperature.dropna().to_numpy())
        assert r.n == len(values)
        assert abs(r.cities - own.City.nunique()) <= 0.05 * own.City.nunique()
        for q, found in ((0.1, r.P10), (0.5, r.P50), (0.9, r.P90)):
            if not len(values):
                assert found is None
                continue
            low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
            wanted, slack = math.ceil(q * len(values)), max(1, 0.01 * len(values))
            assert low <= high and low - slack <= wanted <= high + slack


def test_default_periods_are_years_and_decades(spark):
    store = spark.createDataFrame([(199912,), (200001,)], "month int")
    found = {tuple(r) for r in period_store.years_and_decades(store).collect()}
    assert found == {(199912, 199901, 199912), (199912, 199001, 199912), (200001, 200001, 200012), (200001, 200001, 200912)}
