"""Landing folders of real files: listing, line numbers, the audit, the jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from climetric.plans import jobs
from climetric.sources import files as file_sinks
from climetric.sources import landing

HEADER = "Date,City,Temperature,Rainfall,Humidity,WindSpeed,Pressure"

# Made-up landing files for the test.
EDGE = [HEADER,
        "2024-01-01,A,10,1,50,5,1000", "2024-01-02,A,,3,,5,1000", "2024-02-01,A,40,,70,5,1000",
        "not-a-date,A,999,999,999,5,1000", "2024-01-01,,20,2,60,5,1000",
        "2024-01-01,B,5,,40,,", "2024-01-01,B,5,,40,,", "2024-01-02,B,abc,,70,,",
        "2024-01-01,C,NaN,1,50,5,1000", "2024-02-01,C,,1,50,5,1000", "2024-03-01,C,8,1,50,5,1000"]
BOUNDARY = [HEADER] + [f"2024-01-{d:02d},D,1,1,{'' if d == 1 else 50},1,1000" for d in range(1, 11)]
TOKENS = [HEADER] + [f"2024-01-{d:02d},E,1,{'NA' if d == 1 else 'null' if d == 2 else 1},50,1,1000"
                     for d in range(1, 11)]
FILES = {
    "edge.csv": EDGE,
    "boundary.csv": BOUNDARY,
    "tokens.csv": TOKENS,
    "narrow.csv": ["Date,City,Temperature", "2024-01-01,F,3"],
    "swapped.csv": ["Date,City,Rainfall,Temperature,Humidity,WindSpeed,Pressure",
                    '2024-01-01,"G, North",2,30,50,1,1000'],
    "header_only.csv": [HEADER],
    "UPPER.CSV": [HEADER, "2024-01-01,H,1,1,1,1,1"],
    "notes.txt": ["not data"],
    "_hidden.csv": [HEADER, "2024-01-01,I,1,1,1,1,1"],
}


def _write(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def folder(workdir):
    path = os.path.join(workdir, "landing")
    os.makedirs(path)
    for name, lines in FILES.items():
        _write(path, name, lines)
    open(os.path.join(path, "zero.csv"), "w").close()
    return path


def test_audit_of_a_folder(spark, folder):
    files, lines = landing.read_landing_folder(spark, folder)
    report = landing.quality_report(files, lines).first()
    assert report.total_rows == 33
    assert report.issues == sorted([
        "edge.csv: Rainfall has 36.4% missing values",
        "edge.csv: Temperature has 27.3% missing values",
        "narrow.csv: Missing columns Humidity, Rainfall",
        "tokens.csv: Rainfall has 20.0% missing values",
        "zero.csv: Missing columns City, Date, Humidity, Rainfall, Temperature",
    ])


def test_listing_and_row_counts(spark, folder):
    files, lines = landing.read_landing_folder(spark, folder)
    names = {os.path.basename(r.file_path) for r in landing.input_files(files).collect()}
    assert names == {"edge.csv", "boundary.csv", "tokens.csv", "narrow.csv", "swapped.csv",
                     "header_only.csv", "zero.csv"}
    counts = {os.path.basename(r.file_path): (r.rows, r.empty_file)
              for r in landing.file_row_counts(files, lines).collect()}
    assert counts["header_only.csv"] == (0, False)
    assert counts["zero.csv"] == (0, True)
    assert counts["edge.csv"] == (11, False)


def test_files_keep_their_names_in_listing_and_lines(spark, workdir):
    names = ["two words.csv", "plus+and%20percent.csv", "é#1.csv", "empty one.csv", "sub/inner file.csv"]
    path = os.path.join(workdir, "odd names")
    os.makedirs(os.path.join(path, "sub"))
    for name in names:
        _write(path, name, [] if name.startswith("empty") else [HEADER, "2024-01-01,A,1,1,1,1,1"])
    for recursive, expected in ((False, names[:4]), (True, names)):
        files, lines = landing.read_landing_folder(spark, path, recursive)
        found = {r.file_path.split("odd names/")[1]: r for r in files.collect()}
        assert set(found) == set(expected)
        assert {n: r.size_bytes for n, r in found.items()} == {
            n: os.path.getsize(os.path.join(path, n)) for n in expected}
        assert all(abs(r.modified_at.timestamp() - os.path.getmtime(os.path.join(path, n))) < 1
                   for n, r in found.items())
        counts = landing.file_row_counts(files, lines).collect()
        assert sorted(r.rows for r in counts) == [0] + [1] * (len(expected) - 1)


def test_fixed_read_binds_by_position_and_honours_quotes(spark, folder):
    _, lines = landing.read_landing_folder(spark, folder)
    rows = {(os.path.basename(r.file_path), r.line_no): r
            for r in landing.fixed_schema_read(lines).collect()}
    swapped = rows[("swapped.csv", 2)]
    assert swapped.City == "G, North" and swapped.Temperature == 2.0 and swapped.Rainfall == 30.0
    bad = rows[("edge.csv", 9)]
    assert bad.City == "B" and bad.Temperature is None
    assert rows[("edge.csv", 6)].City is None
    narrow = rows[("narrow.csv", 2)]
    assert narrow.Temperature == 3.0 and narrow.Rainfall is None


def test_line_numbers_survive_split_files(spark, workdir):
    path = os.path.join(workdir, "big")
    os.makedirs(path)
    # Made-up rows; the file is larger than one split.
    body = [HEADER] + [f"2024-01-{1 + i % 28:02d},City{i % 5},{i % 40}.5,0.1,50,1,1000"
                       for i in range(40000)]
    _write(path, "big.csv", body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        _, lines = landing.read_landing_folder(spark, path)
        got = lines.select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in got) == [(i + 1, t) for i, t in enumerate(body)]


def test_summary_job_reruns_replace_only_their_date(spark, folder, workdir):
    out = os.path.join(workdir, "out")
    jobs.summary_job_main(spark, folder, out, "2024-05-01")
    first = spark.read.parquet(file_sinks.snapshot_path(out, "2024-05-01")).collect()
    jobs.summary_job_main(spark, folder, out, "2024-05-02")
    jobs.summary_job_main(spark, folder, out, "2024-05-01")
    again = spark.read.parquet(file_sinks.snapshot_path(out, "2024-05-01")).collect()
    assert list(map(str, first)) == list(map(str, again))
    assert sorted(os.listdir(out)) == ["weather_summary_2024-05-01", "weather_summary_2024-05-02"]
    check = file_sinks.snapshot_check(spark, out, "2024-05-01").first()
    assert check.data_files == 1 and check.total_rows == len(first)
    with pytest.raises(FileNotFoundError):
        file_sinks.snapshot_check(spark, out, "2024-05-03")


def test_daily_run_refuses_a_folder_without_csv(spark, workdir):
    path = os.path.join(workdir, "empty")
    os.makedirs(path)
    _write(path, "notes.txt", ["nothing to load"])
    with pytest.raises(FileNotFoundError):
        jobs.daily_run_main(spark, path, os.path.join(workdir, "out"), dt.date(2024, 5, 1))
    assert not os.path.exists(os.path.join(workdir, "out"))


def test_daily_run_publishes_the_summary(spark, folder, workdir):
    out = os.path.join(workdir, "out")
    rows = jobs.daily_run_main(spark, folder, out, dt.date(2024, 5, 1)).collect()
    keys = [(r.Year, r.Month, r.City) for r in rows]
    assert keys == sorted(keys)
    assert ("2024", 1, "B") not in keys and (2024, 1, "A") in keys


def test_header_and_read_by_header(spark, folder):
    files, lines = landing.read_landing_folder(spark, folder)
    variants = {r.header: r for r in landing.header_variants(files, lines).collect()}
    assert variants[HEADER].files == 4 and variants[HEADER].matches_fixed_schema
    assert variants[None].files == 1
    values = landing.read_by_header(files, lines).where(
        F.col("file_path").endswith("tokens.csv") & (F.col("column_name") == "Rainfall"))
    assert sorted((r.line_no, r.value) for r in values.collect())[:3] == [(2, None), (3, None), (4, "1")]


def test_missing_folder_fails_the_run(spark, workdir):
    with pytest.raises(FileNotFoundError):
        jobs.daily_run_main(spark, os.path.join(workdir, "nowhere"), os.path.join(workdir, "out"),
                            dt.date(2024, 5, 1))


def test_range_quarantine_splits_every_row_once(spark, sf001, workdir):
    from climetric.plans import observations
    from climetric.sources import tables
    out = os.path.join(workdir, "ranges")
    failing = observations.reading_range_quarantine(spark, sf001, out)
    plausible = spark.read.parquet(os.path.join(out, "plausible"))
    assert failing.count() + plausible.count() == tables.readings(spark, sf001).count()
    assert failing.where(F.size("failed") == 0).count() == 0
