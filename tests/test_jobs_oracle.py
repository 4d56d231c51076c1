"""The summary job, the daily run, loads and merges against their SQL statements."""

from __future__ import annotations

import pytest

from climetric.plans import analytics as A
from climetric.plans import jobs as J
from compare import assert_same

CASES = [
    ("snapshot_output_check", J.SNAPSHOT_OUTPUT_CHECK_SQL),
    ("incremental_landing_load", J.INCREMENTAL_LANDING_LOAD_SQL),
    ("upsert_monthly_summary", J.UPSERT_MONTHLY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(J, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", ["monthly_summary_job", "weather_daily_run"])
def test_published_summary_matches_sql_in_order(spark, sf001, name):
    assert_same(getattr(J, name)(spark, sf001), J.MONTHLY_SUMMARY_JOB_SQL, sf001, ordered=True)


def test_heavy_hitters_match_sql(spark, sf001):
    assert_same(A.heavy_hitter_cities(spark, sf001), A.HEAVY_HITTER_CITIES_SQL, sf001)
