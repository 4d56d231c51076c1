"""SQL statements of what the jobs compute, used to check them independently.

Each job module keeps the statement of its result next to its code, as a
constant named after the result. The statements are plain SQL over views
named after the tables (``readings``, ``places``, ``states``,
``landing_files``, ``landing_lines``) and are run by DuckDB in the tests. The
common-table expressions below state the shared steps once: parsing the
observation day, the kept rows and the gap-filled rows.
"""

from __future__ import annotations

# The observation day: a four-digit year, optional '-month' and '-day', and
# after a day an optional ' ' or 'T' with any text; surrounding white space is
# ignored; a missing month or day is 1; the date must exist.
def parsed_rows(source: str = "readings") -> str:
    return r"""
trimmed AS (
  SELECT *, regexp_replace(Date, '^\s+|\s+$', '', 'g') AS __s FROM """ + source + r"""
), parsed AS (
  SELECT * EXCLUDE (__s),
    CASE WHEN regexp_full_match(__s, '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?')
              AND NOT starts_with(__s, '0000')
         THEN CAST(try_strptime(
                regexp_extract(__s, '^[0-9]{4}') || '-'
                || coalesce(nullif(regexp_extract(__s, '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1') || '-'
                || coalesce(nullif(regexp_extract(__s, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'),
                '%Y-%m-%d') AS DATE)
    END AS parsed_date
  FROM trimmed
)"""


def kept_rows(source: str = "readings", extra: str = ", source_file, loaded_at") -> str:
    return parsed_rows(source) + """, kept AS (
  SELECT City, parsed_date AS Date, Temperature, Rainfall, Humidity, WindSpeed, Pressure,
         CAST(year(parsed_date) AS INTEGER) AS Year, CAST(month(parsed_date) AS INTEGER) AS Month
         """ + extra + """
  FROM parsed WHERE parsed_date IS NOT NULL AND City IS NOT NULL
)"""


def clean_rows(source: str = "readings", extra: str = ", source_file, loaded_at") -> str:
    return kept_rows(source, extra) + """, city_means AS (
  SELECT City, avg(Temperature) AS mt, avg(Rainfall) AS mr, avg(Humidity) AS mh,
         avg(WindSpeed) AS mw, avg(Pressure) AS mp
  FROM kept GROUP BY City
), clean AS (
  SELECT k.City, k.Date, coalesce(k.Temperature, m.mt) AS Temperature,
         coalesce(k.Rainfall, m.mr) AS Rainfall, coalesce(k.Humidity, m.mh) AS Humidity,
         coalesce(k.WindSpeed, m.mw) AS WindSpeed, coalesce(k.Pressure, m.mp) AS Pressure,
         k.Year, k.Month
  FROM kept k JOIN city_means m ON k.City = m.City
)"""


def monthly_rows(source: str = "readings", extra: str = ", source_file, loaded_at") -> str:
    return clean_rows(source, extra) + """, monthly AS (
  SELECT Year, Month, City, avg(Temperature) AS AvgTemperature,
         sum(Rainfall) AS TotalRainfall, avg(Humidity) AS AvgHumidity
  FROM clean GROUP BY Year, Month, City
)"""


PARSED_READINGS = parsed_rows()
KEPT_ROWS = kept_rows()
CLEAN_ROWS = clean_rows()
MONTHLY_SUMMARY = monthly_rows()

YEARLY_SUMMARY = CLEAN_ROWS + """, yearly AS (
  SELECT Year, City, avg(Temperature) AS AvgTemperature, sum(Rainfall) AS TotalRainfall,
         avg(Humidity) AS AvgHumidity, count(*) AS rows, count(DISTINCT Date) AS days
  FROM clean GROUP BY Year, City
)"""

# Great-circle distance in km between places a and b.
DISTANCE_KM = ("2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)"
               " + cos(radians(a.latitude)) * cos(radians(b.latitude))"
               " * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))")

NEARBY_PAIRS = f"""
pairs AS (
  SELECT a.City AS CityA, b.City AS CityB, {DISTANCE_KM} AS DistanceKm
  FROM places a JOIN places b ON a.City < b.City
  WHERE {DISTANCE_KM} <= 50
), edges AS (
  SELECT CityA AS City, CityB AS Neighbor FROM pairs
  UNION ALL SELECT CityB, CityA FROM pairs
)"""

# A name without regard to case, spacing and Unicode form; {c} stands for the column.
NAME_KEY = ("lower(regexp_replace(regexp_replace(nfc_normalize({c}), '^\\s+|\\s+$', '', 'g'),"
            " '\\s+', ' ', 'g'))")


def csv_fields_sql(line: str) -> str:
    """Fields of a CSV line split on commas outside double quotes, quotes removed."""
    return (f"list_transform(regexp_extract_all({line} || ',', '(\"(?:[^\"]|\"\")*\"|[^,\"]*),', 1), "
            "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
            "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)")


INPUT_FILE = ("(ends_with(file_path, '.csv') AND NOT starts_with(regexp_extract(file_path, '([^/]*)$', 1), '_') "
              "AND NOT starts_with(regexp_extract(file_path, '([^/]*)$', 1), '.'))")

DATA_LINES = f"""
input_lines AS (
  SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS line
  FROM landing_lines WHERE {INPUT_FILE}
), data_lines AS (
  SELECT file_path, line_no, line, {csv_fields_sql('line')} AS f
  FROM input_lines WHERE line_no > 1 AND line <> ''
)"""

HEADERS = f""", headers AS (
  SELECT lf.file_path, lf.size_bytes, h.line AS header,
         CASE WHEN h.line IS NOT NULL THEN {csv_fields_sql('h.line')} END AS cols
  FROM landing_files lf LEFT JOIN (SELECT file_path, line FROM input_lines WHERE line_no = 1) h
    ON lf.file_path = h.file_path
  WHERE {INPUT_FILE.replace('file_path', 'lf.file_path')}
), row_counts AS (
  SELECT h.file_path, coalesce(c.n, 0)::BIGINT AS rows, h.size_bytes = 0 AS empty_file
  FROM headers h LEFT JOIN (SELECT file_path, count(*) AS n FROM data_lines GROUP BY file_path) c
    ON h.file_path = c.file_path
)"""

FIXED_READ = DATA_LINES + r""", fixed AS (
  SELECT file_path, line_no,
    nullif(f[1], '') AS Date, nullif(f[2], '') AS City,
    CASE WHEN f[3] = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN f[3]::DOUBLE END AS Temperature,
    CASE WHEN f[4] = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN f[4]::DOUBLE END AS Rainfall,
    CASE WHEN f[5] = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN f[5]::DOUBLE END AS Humidity,
    CASE WHEN f[6] = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN f[6]::DOUBLE END AS WindSpeed,
    CASE WHEN f[7] = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN f[7]::DOUBLE END AS Pressure
  FROM data_lines
)"""
