"""The readings summaries against their SQL statements, at sf0.01."""

from __future__ import annotations

import pytest

from climetric.plans import summaries as S
from compare import assert_same

CASES = [
    ("clean_observations", S.CLEAN_OBSERVATIONS_SQL),
    ("city_measure_means", S.CITY_MEASURE_MEANS_SQL),
    ("rejected_rows", S.REJECTED_ROWS_SQL),
    ("stage_row_counts", S.STAGE_ROW_COUNTS_SQL),
    ("monthly_city_summary", S.MONTHLY_CITY_SUMMARY_SQL),
    ("yearly_city_summary", S.YEARLY_CITY_SUMMARY_SQL),
    ("summary_rollup", S.SUMMARY_ROLLUP_SQL),
    ("city_monthly_climatology", S.CITY_MONTHLY_CLIMATOLOGY_SQL),
    ("monthly_temperature_anomaly", S.MONTHLY_TEMPERATURE_ANOMALY_SQL),
    ("state_monthly_summary", S.STATE_MONTHLY_SUMMARY_SQL),
    ("daily_national_summary", S.DAILY_NATIONAL_SUMMARY_SQL),
    ("monthly_extremes", S.MONTHLY_EXTREMES_SQL),
    ("monthly_temperature_stats", S.MONTHLY_TEMPERATURE_STATS_SQL),
    ("monthly_temperature_pivot", S.MONTHLY_TEMPERATURE_PIVOT_SQL),
    ("monthly_city_rank", S.MONTHLY_CITY_RANK_SQL),
    ("hottest_month_per_city", S.HOTTEST_MONTH_PER_CITY_SQL),
    ("wettest_days_top_k", S.WETTEST_DAYS_TOP_K_SQL),
    ("resolved_monthly_city_summary", S.RESOLVED_MONTHLY_CITY_SUMMARY_SQL),
    ("late_row_revisions", S.LATE_ROW_REVISIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(S, name)(spark, sf001), sql, sf001)


def test_monthly_summary_is_ordered(spark, sf001):
    assert_same(S.monthly_city_summary(spark, sf001), S.MONTHLY_CITY_SUMMARY_SQL, sf001,
                ordered=True)
