"""The landing-folder readers and audit against their SQL statements."""

from __future__ import annotations

import pytest

from climetric.plans import landing as L
from compare import assert_same

CASES = [
    ("landing_input_check", L.LANDING_INPUT_CHECK_SQL),
    ("landing_fixed_schema_read", L.LANDING_FIXED_SCHEMA_READ_SQL),
    ("file_row_counts", L.FILE_ROW_COUNTS_SQL),
    ("landing_header_variants", L.LANDING_HEADER_VARIANTS_SQL),
    ("landing_read_by_header", L.LANDING_READ_BY_HEADER_SQL),
    ("null_profile_by_file", L.NULL_PROFILE_BY_FILE_SQL),
    ("landing_quality_check", L.LANDING_QUALITY_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(L, name)(spark, sf001), sql, sf001)
