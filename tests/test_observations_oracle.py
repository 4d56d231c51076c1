"""The audit, neighbourhood and time-series jobs against their SQL statements."""

from __future__ import annotations

import pytest

from climetric.plans import observations as O
from compare import assert_same

CASES = [
    ("dedup_readings", O.DEDUP_READINGS_SQL),
    ("reading_range_quarantine", O.READING_RANGE_QUARANTINE_SQL),
    ("city_name_variants", O.CITY_NAME_VARIANTS_SQL),
    ("measure_completeness_by_city", O.MEASURE_COMPLETENESS_BY_CITY_SQL),
    ("late_arrivals", O.LATE_ARRIVALS_SQL),
    ("unknown_city_readings", O.UNKNOWN_CITY_READINGS_SQL),
    ("duplicate_rows_by_file", O.DUPLICATE_ROWS_BY_FILE_SQL),
    ("temperature_outliers", O.TEMPERATURE_OUTLIERS_SQL),
    ("humidity_rainfall_correlation", O.HUMIDITY_RAINFALL_CORRELATION_SQL),
    ("nearby_city_pairs", O.NEARBY_CITY_PAIRS_SQL),
    ("neighbor_temperature_check", O.NEIGHBOR_TEMPERATURE_CHECK_SQL),
    ("station_regions", O.STATION_REGIONS_SQL),
    ("city_offset_estimate", O.CITY_OFFSET_ESTIMATE_SQL),
    ("seasonal_residuals", O.SEASONAL_RESIDUALS_SQL),
    ("rolling_7day_temperature", O.ROLLING_7DAY_TEMPERATURE_SQL),
    ("rainfall_year_to_date", O.RAINFALL_YEAR_TO_DATE_SQL),
    ("monsoon_rainfall_share", O.MONSOON_RAINFALL_SHARE_SQL),
    ("longest_dry_spell", O.LONGEST_DRY_SPELL_SQL),
    ("heat_spell_runs", O.HEAT_SPELL_RUNS_SQL),
    ("monthly_coverage", O.MONTHLY_COVERAGE_SQL),
    ("city_day_gaps", O.CITY_DAY_GAPS_SQL),
    ("city_coverage_span", O.CITY_COVERAGE_SPAN_SQL),
    ("year_over_year_change", O.YEAR_OVER_YEAR_CHANGE_SQL),
    ("temperature_trend", O.TEMPERATURE_TREND_SQL),
    ("daily_records", O.DAILY_RECORDS_SQL),
    ("interpolate_temperature_gaps", O.INTERPOLATE_TEMPERATURE_GAPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(O, name)(spark, sf001), sql, sf001)
