"""Jobs over the landing folder, given as its listing and its lines.

``landing_tables`` reads stored copies of the two tables from a folder;
``read_landing_folder`` (in ``climetric.sources.landing``) builds them from
the files themselves. Every job here accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetric.plans import sql_parts
from climetric.schema import FIXED_COLUMNS, MISSING_TOKENS, REQUIRED_COLUMNS
from climetric.session import materialize
from climetric.sources import landing, tables


def landing_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.landing_files(spark, data_dir), tables.landing_lines(spark, data_dir)


def landing_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    files, _ = landing_tables(spark, data_dir)
    return landing.landing_input_check(files)


def landing_fixed_schema_read(spark: SparkSession, data_dir: str) -> DataFrame:
    _, lines = landing_tables(spark, data_dir)
    return landing.fixed_schema_read(lines)


def landing_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_by_header(*landing_tables(spark, data_dir))


def landing_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.header_variants(*landing_tables(spark, data_dir))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_row_counts(*landing_tables(spark, data_dir))


def null_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.null_profile_by_file(*landing_tables(spark, data_dir))


def landing_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit as one row; its issues are also logged as warnings."""
    report = materialize(landing.quality_report(*landing_tables(spark, data_dir)), "audit")
    landing.log_quality_report(report)
    return report


# What each job returns, stated in SQL over the stored tables -----------------------------------

_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS) + "]"
_FIXED_LIST = "[" + ", ".join(f"'{c}'" for c in FIXED_COLUMNS) + "]"
_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"

LANDING_INPUT_CHECK_SQL = f"""
SELECT file_path, size_bytes, modified_at FROM landing_files WHERE {sql_parts.INPUT_FILE}"""

LANDING_FIXED_SCHEMA_READ_SQL = "WITH" + sql_parts.FIXED_READ + " SELECT * FROM fixed"

FILE_ROW_COUNTS_SQL = "WITH" + sql_parts.DATA_LINES + sql_parts.HEADERS + """
SELECT file_path, rows, empty_file FROM row_counts"""

LANDING_HEADER_VARIANTS_SQL = "WITH" + sql_parts.DATA_LINES + sql_parts.HEADERS + f"""
SELECT h.header, any_value(h.cols) AS columns, count(*) AS files, sum(r.rows)::BIGINT AS rows,
       coalesce(any_value(h.cols) = {_FIXED_LIST}, false) AS matches_fixed_schema
FROM headers h JOIN row_counts r ON h.file_path = r.file_path
GROUP BY h.header"""

_BY_HEADER = f""", by_header AS (
  SELECT d.file_path, d.line_no, CAST(i AS INTEGER) AS column_pos, h.cols[i] AS column_name,
         CASE WHEN i <= len(d.f) AND d.f[i] <> '' AND d.f[i] NOT IN {_TOKENS} THEN d.f[i] END AS value
  FROM data_lines d JOIN headers h ON d.file_path = h.file_path,
       LATERAL (SELECT unnest(range(1, len(h.cols) + 1)) AS i)
  WHERE h.cols IS NOT NULL
)"""

LANDING_READ_BY_HEADER_SQL = ("WITH" + sql_parts.DATA_LINES + sql_parts.HEADERS + _BY_HEADER
                              + " SELECT * FROM by_header")

_PROFILE = f""", profile AS (
  SELECT h.file_path, c.column_name, r.rows,
         coalesce((SELECT count(*) FROM by_header b
                   WHERE b.file_path = h.file_path AND b.column_name = c.column_name
                     AND b.column_pos = list_position(h.cols, c.column_name)
                     AND b.value IS NULL), 0) AS missing
  FROM headers h
  JOIN row_counts r ON h.file_path = r.file_path
  JOIN (SELECT unnest({_REQUIRED_LIST}) AS column_name) c ON list_contains(h.cols, c.column_name)
  WHERE h.cols IS NOT NULL
)"""

NULL_PROFILE_BY_FILE_SQL = ("WITH" + sql_parts.DATA_LINES + sql_parts.HEADERS + _BY_HEADER + _PROFILE
                            + """
SELECT file_path, column_name, rows, missing::BIGINT AS missing,
       CASE WHEN rows > 0 THEN 100.0 * missing / rows END AS missing_pct,
       coalesce(rows > 0 AND 100.0 * missing / rows > 10, false) AS over_threshold
FROM profile""")

LANDING_QUALITY_CHECK_SQL = ("WITH" + sql_parts.DATA_LINES + sql_parts.HEADERS + _BY_HEADER + _PROFILE
                             + f""", issues AS (
  SELECT regexp_extract(file_path, '([^/]*)$', 1) || ': Missing columns '
         || array_to_string(list_sort(list_filter({_REQUIRED_LIST},
                lambda c: NOT list_contains(coalesce(cols, []), c))), ', ') AS issue
  FROM headers
  WHERE len(list_filter({_REQUIRED_LIST}, lambda c: NOT list_contains(coalesce(cols, []), c))) > 0
  UNION ALL
  SELECT regexp_extract(file_path, '([^/]*)$', 1) || ': ' || column_name || ' has '
         || printf('%.1f', 100.0 * missing / rows) || '% missing values'
  FROM profile WHERE rows > 0 AND 100.0 * missing / rows > 10
)
SELECT (SELECT sum(rows) FROM row_counts)::BIGINT AS total_rows,
       coalesce((SELECT list_sort(list(issue)) FROM issues), []) AS issues""")
