"""Loads and streams that must survive reruns and restarts without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from climetric.operators import cleaning, quality, summary
from climetric.plans import jobs
from climetric.schema import READINGS_COLUMNS, READINGS_SCHEMA
from climetric.streaming import jobs as streams

UTC = dt.timezone.utc
LISTING = "file_path string, size_bytes bigint, modified_at timestamp"
LINES = "file_path string, line_no bigint, line string"
HEADER = "Date,City,Temperature,Rainfall,Humidity,WindSpeed,Pressure"


def _landing(spark, version: int):
    # Made-up landing files: b.csv changes in version 2, c.csv arrives in version 2.
    t1, t2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    files = [("/l/a.csv", 10, t1), ("/l/b.csv", 10, t1 if version == 1 else t2)]
    lines = [("/l/a.csv", 1, HEADER), ("/l/a.csv", 2, "2024-01-01,A,1,1,1,1,1000"),
             ("/l/b.csv", 1, HEADER), ("/l/b.csv", 2, "2024-01-01,B,1,1,1,1,1000")]
    if version == 2:
        files.append(("/l/c.csv", 10, t2))
        lines = [r for r in lines if r[0] != "/l/b.csv"] + [
            ("/l/b.csv", 1, HEADER), ("/l/b.csv", 2, "2024-01-01,B,2,2,2,2,1000"),
            ("/l/b.csv", 3, "2024-01-02,B,3,3,3,3,1000"),
            ("/l/c.csv", 1, HEADER), ("/l/c.csv", 2, "2024-01-01,C,4,4,4,4,1000")]
    return spark.createDataFrame(files, LISTING), spark.createDataFrame(lines, LINES)


def _keys(df):
    return sorted((r.file_path, r.line_no, r.Temperature) for r in df.collect())


def test_incremental_load_is_idempotent_and_replaces_changed_files(spark, workdir):
    target = os.path.join(workdir, "raw")
    first = jobs.incremental_load(*_landing(spark, 1), target)
    assert _keys(first) == [("/l/a.csv", 2, 1.0), ("/l/b.csv", 2, 1.0)]
    assert _keys(jobs.incremental_load(*_landing(spark, 1), target)) == _keys(first)
    # A run that wrote its rows but stopped before its commit leaves no trace.
    files, lines = _landing(spark, 2)
    jobs.landing.fixed_schema_read(lines).withColumn("loaded_at", F.current_timestamp()) \
        .write.parquet(os.path.join(target, "rows", "batch_id=interrupted"))
    final = jobs.incremental_load(files, lines, target)
    expected = [("/l/a.csv", 2, 1.0), ("/l/b.csv", 2, 2.0), ("/l/b.csv", 3, 3.0),
                ("/l/c.csv", 2, 4.0)]
    assert _keys(final) == expected
    assert _keys(jobs.incremental_load(files, lines, target)) == expected


def _write_arrival(spark, rows, folder):
    spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _reading(date, city, t, loaded):
    # Made-up readings.
    return (date, city, t, 1.0, 50.0, 5.0, 1000.0, f"raw/{city}.csv",
            dt.datetime(*loaded, tzinfo=UTC))


BATCH1 = [_reading("2024-01-01", "A", 10.0, (2024, 1, 2, 1)),
          _reading("2024-01-01", "A", 10.0, (2024, 1, 2, 1)),
          _reading("2024-01-02", "A", None, (2024, 1, 3, 1)),
          _reading("2024-01-02", "B", float("nan"), (2024, 1, 3, 2))]
BATCH2 = [_reading("2024-01-01", "A", 10.0, (2024, 1, 2, 1)),
          _reading("2023-12-01", "A", 30.0, (2024, 1, 4, 1)),
          _reading("bad", None, 1.0, (2024, 1, 4, 2)),
          _reading("2024-01-03", "B", 5.0, (2024, 1, 4, 3))]


def _batch_summary(spark, rows):
    raw = spark.createDataFrame(rows, READINGS_SCHEMA)
    return sorted(map(str, summary.monthly_summary(cleaning.clean_observations(raw))
                      .select("Year", "Month", "City", "AvgTemperature", "TotalRainfall",
                              "AvgHumidity").collect()))


def test_streams_restart_without_loss_or_repeats(spark, workdir):
    arrivals = os.path.join(workdir, "arrivals")
    _write_arrival(spark, BATCH1, arrivals)
    run = {name: (os.path.join(workdir, name, "out"), os.path.join(workdir, name, "ckpt"))
           for name in ("dedup", "summary", "counts")}

    def run_all():
        src = streams.readings_stream(spark, arrivals)
        return (streams.stream_dedup_readings(src, *run["dedup"]),
                streams.stream_monthly_summary(src, *run["summary"]),
                streams.stream_arrival_counts(src, *run["counts"]))

    dedup, monthly, counts = run_all()
    assert dedup.count() == 3
    assert sorted(map(str, monthly.collect())) == _batch_summary(spark, BATCH1)
    _write_arrival(spark, BATCH2, arrivals)
    dedup, monthly, counts = run_all()
    everything = BATCH1 + BATCH2
    expected = quality.dedup_readings(spark.createDataFrame(everything, READINGS_SCHEMA))
    assert dedup.count() == expected.count() == 6
    assert sorted(map(str, monthly.collect())) == _batch_summary(spark, everything)
    assert counts.agg(F.sum("rows")).first()[0] == len(everything)
    # A third run with nothing new changes nothing.
    again = run_all()
    assert again[0].count() == 6
    assert sorted(map(str, again[1].collect())) == _batch_summary(spark, everything)


def test_stream_ingest_processes_each_file_once(spark, workdir):
    listing_dir = os.path.join(workdir, "listing")
    files, lines = _landing(spark, 2)
    files.where("file_path = '/l/a.csv'").write.mode("append").parquet(listing_dir)
    out, ckpt = os.path.join(workdir, "ingest"), os.path.join(workdir, "ingest-ckpt")
    first = streams.stream_landing_ingest(
        streams.landing_listing_stream(spark, listing_dir), lines, out, ckpt)
    assert _keys(first) == [("/l/a.csv", 2, 1.0)]
    files.where("file_path <> '/l/a.csv'").write.mode("append").parquet(listing_dir)
    final = streams.stream_landing_ingest(
        streams.landing_listing_stream(spark, listing_dir), lines, out, ckpt)
    assert _keys(final) == [("/l/a.csv", 2, 1.0), ("/l/b.csv", 2, 2.0), ("/l/b.csv", 3, 3.0),
                            ("/l/c.csv", 2, 4.0)]


def test_upsert_summary_matches_a_full_recompute(spark, workdir):
    from climetric.plans.jobs import merge_monthly_summary
    raw = spark.createDataFrame(BATCH1 + BATCH2, READINGS_SCHEMA)
    table = os.path.join(workdir, "summary-table")
    for cutoff in (dt.datetime(2024, 1, 3, tzinfo=UTC), dt.datetime(2024, 1, 5, tzinfo=UTC),
                   dt.datetime(2024, 1, 5, tzinfo=UTC)):
        merge_monthly_summary(raw, cutoff, table)
    got = spark.read.parquet(os.path.join(table, "summary")).drop("city_part")
    assert sorted(map(str, got.select("Year", "Month", "City", "AvgTemperature", "TotalRainfall",
                                      "AvgHumidity").collect())) == _batch_summary(spark, BATCH1 + BATCH2)
    assert set(READINGS_COLUMNS) >= {"City", "loaded_at"}


def test_keyed_table_reads_through_compaction(spark, workdir):
    from climetric.streaming.sinks import KeyedTable
    table = KeyedTable(os.path.join(workdir, "keyed"), ["k"], compact_every=2)
    expected = {}
    for batch_id in range(7):
        rows = [(f"k{(batch_id + i) % 4}", batch_id * 10 + i) for i in range(2)]
        table.write_batch(spark.createDataFrame(rows, "k string, v bigint"), batch_id)
        expected.update(dict(rows))
        got = {r.k: r.v for r in table.read(spark).collect()}
        assert got == expected, batch_id
    assert sorted(os.listdir(os.path.join(workdir, "keyed", "base")))[-1].startswith("upto=")
    earlier = {r.k: r.v for r in table.read(spark, before=3).collect()}
    replay = {}
    for batch_id in range(3):
        replay.update({f"k{(batch_id + i) % 4}": batch_id * 10 + i for i in range(2)})
    assert earlier == replay
    counts = KeyedTable(os.path.join(workdir, "counts"), ["k"], compact_every=2)
    for batch_id in range(5):
        counts.add_counts(spark.createDataFrame([("a", 1), (None, 2)], "k string, n bigint"), batch_id)
    counts.add_counts(spark.createDataFrame([("a", 1), (None, 2)], "k string, n bigint"), 4)
    assert sorted((r.k or "", r.n) for r in counts.read(spark).collect()) == [("", 10), ("a", 5)]


def test_a_batch_of_counts_stores_only_what_it_brings(spark, workdir):
    from climetric.streaming.sinks import KeyedTable
    table = KeyedTable(os.path.join(workdir, "counts"), ["k"])
    for batch_id in range(3):
        table.add_counts(spark.createDataFrame([("a", 2)], "k string, n bigint"), batch_id)
    stored = spark.read.parquet(os.path.join(workdir, "counts", "log"))
    assert [r.added_n for r in stored.collect()] == [2, 2, 2]
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 6)]
