"""Cleaning and summary rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from climetric.functions.dates import parse_observation_date
from climetric.operators import cleaning, summary
from climetric.schema import RAW_FIXED_SCHEMA

NAN = float("nan")

# Made-up readings: (Date, City, Temperature, Rainfall, Humidity, WindSpeed, Pressure).
EDGE_ROWS = [
    ("2024-01-01", "A", 10.0, 1.0, 50.0, 5.0, 1000.0),
    ("2024-01-02", "A", None, 3.0, None, 5.0, 1000.0),
    ("2024-02-01", "A", 40.0, None, 70.0, 5.0, 1000.0),
    ("not-a-date", "A", 999.0, 999.0, 999.0, 5.0, 1000.0),
    ("2024-01-01", None, 20.0, 2.0, 60.0, 5.0, 1000.0),
    ("2024-01-01", "B", 5.0, None, 40.0, None, None),
    ("2024-01-01", "B", 5.0, None, 40.0, None, None),
    ("2024-01-02", "B", None, None, 70.0, None, None),
    ("2024-01-01", "C", NAN, 1.0, 50.0, 5.0, 1000.0),
    ("2024-02-01", "C", None, 1.0, 50.0, 5.0, 1000.0),
    ("2024-03-01", "C", 8.0, 1.0, 50.0, 5.0, 1000.0),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) < 1e-9


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_FIXED_SCHEMA)


def test_monthly_summary_of_edge_rows(edge):
    clean = cleaning.clean_observations(edge)
    assert clean.count() == 9
    got = summary.ordered_summary(summary.monthly_summary(clean)).collect()
    expected = [
        (2024, 1, "A", 17.5, 4.0, 55.0),
        (2024, 1, "B", 5.0, None, 50.0),
        (2024, 1, "C", NAN, 1.0, 50.0),
        (2024, 2, "A", 40.0, 2.0, 70.0),
        (2024, 2, "C", NAN, 1.0, 50.0),
        (2024, 3, "C", 8.0, 1.0, 50.0),
    ]
    assert len(got) == len(expected)
    for row, exp in zip(got, expected):
        assert tuple(row[:3]) == exp[:3]
        for a, b in zip(row[3:], exp[3:]):
            assert _same(a, b), (row, exp)


def test_imputation_keeps_rows_values_and_means(edge):
    kept = cleaning.kept_observations(edge)
    clean = cleaning.clean_observations(edge)
    assert clean.count() == kept.count()
    before = {r["City"]: r for r in cleaning.group_means(kept).collect()}
    after = {r["City"]: r for r in cleaning.group_means(
        clean.select("City", "Date", "Temperature", "Rainfall", "Humidity", "WindSpeed",
                     "Pressure")).collect()}
    for city, row in before.items():
        for m in ("mean_Temperature", "mean_Humidity", "mean_Rainfall"):
            assert _same(row[m], after[city][m])
    twice = cleaning.clean_observations(clean.select(
        F.date_format("Date", "yyyy-MM-dd").alias("Date"), "City", "Temperature", "Rainfall",
        "Humidity", "WindSpeed", "Pressure"))
    assert sorted(map(str, twice.collect())) == sorted(map(str, clean.collect()))


def test_rejected_and_kept_account_for_every_row(spark, edge):
    rejected = cleaning.rejected_rows(edge.withColumn("source_file", F.lit("f"))
                                      .withColumn("loaded_at", F.current_timestamp()))
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["missing_city", "unparseable_date"]
    counts = cleaning.stage_row_counts(edge).first()
    assert (counts.rows_read, counts.rows_kept, counts.rows_dropped_date,
            counts.rows_dropped_city) == (11, 9, 1, 1)


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05", dt.date(2024, 1, 5)),
    ("2024-1-5", dt.date(2024, 1, 5)),
    ("  2024-01-05  ", dt.date(2024, 1, 5)),
    ("2024-01-05 10:00:00", dt.date(2024, 1, 5)),
    ("2024-01-05T10:00", dt.date(2024, 1, 5)),
    ("2024-01", dt.date(2024, 1, 1)),
    ("2024", dt.date(2024, 1, 1)),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2024/01/05", None),
    ("05-01-2024", None),
    ("31/12/2099", None),
    ("20240105", None),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("2024-01 10:00", None),
    ("+2024-01-05", None),
    ("12024-01-05", None),
    ("", None),
    ("TBD", None),
    (None, None),
])
def test_parse_observation_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_observation_date(F.col("t"))).first()[0] == expected


def test_results_do_not_depend_on_partitioning(spark, edge):
    one = summary.monthly_summary(cleaning.clean_observations(edge.coalesce(1)))
    many = summary.monthly_summary(cleaning.clean_observations(edge.repartition(7)))
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_odd_tables_run_end_to_end(spark, data_root):
    from climetric.plans import summaries
    odd = f"{data_root}/odd"
    rows = summaries.monthly_city_summary(spark, odd).collect()
    keys = [(r.Year, r.Month, r.City) for r in rows]
    assert keys == sorted(keys) and len(keys) == len(set(keys))
