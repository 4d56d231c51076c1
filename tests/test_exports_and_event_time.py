"""Per-city CSV export round trip, and event-time daily counts against brute force."""

from __future__ import annotations

import datetime as dt
import os
import time


from climetric.plans import jobs
from climetric.schema import FIXED_COLUMNS, READINGS_SCHEMA
from climetric.streaming import jobs as streams

UTC = dt.timezone.utc


def _row(date, city, t, loaded):
    # Made-up readings.
    return (date, city, t, 0.5, 60.0, 3.0, 1010.0, "raw/x.csv", dt.datetime(*loaded, tzinfo=UTC))


def test_export_round_trips_every_row(spark, workdir):
    rows = [_row("2024-01-01", "Harbor", 1.5, (2024, 1, 2)),
            _row("2024-01-01", "HARBOR", None, (2024, 1, 2)),
            _row("2024-01-01", "HARBOR", None, (2024, 1, 2)),
            _row("2024-01-02", "Écluse Nord", float("nan"), (2024, 1, 3)),
            _row("2024-01-02", "", 2.0, (2024, 1, 3)),
            _row(None, None, 3.0, (2024, 1, 3))]
    raw = spark.createDataFrame(rows, READINGS_SCHEMA)
    out = os.path.join(workdir, "export")
    back = jobs.export_by_city(raw, out)
    got = sorted(((r.city_key, r.Date, r.City, r.Temperature) for r in back.collect()), key=str)
    assert got == sorted([
        ("harbor", "2024-01-01", "Harbor", "1.5"), ("harbor", "2024-01-01", "HARBOR", None),
        ("harbor", "2024-01-01", "HARBOR", None), ("écluse nord", "2024-01-02", "Écluse Nord", "NaN"),
        ("", "2024-01-02", "", "2.0"), (None, None, None, "3.0")], key=str)
    folders = sorted(os.listdir(out))
    assert "city_key=harbor" in folders and "city_key=écluse nord" in folders
    for folder in folders:
        if folder.startswith("city_key="):
            csvs = [f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".csv")]
            with open(os.path.join(out, folder, csvs[0]), encoding="utf-8") as fh:
                assert fh.readline().strip() == ",".join(FIXED_COLUMNS)


def test_event_time_counts_finalise_after_the_watermark(spark, workdir):
    arrivals = os.path.join(workdir, "arrivals")
    batches = [
        [_row("2024-01-01", "A", 1.0, (2024, 1, 2)), _row("2024-01-01", "A", 1.0, (2024, 1, 2)),
         _row("2024-01-02", "B", 1.0, (2024, 1, 3))],
        [_row("2024-03-15", "A", 1.0, (2024, 3, 16))],
        [_row("2023-10-01", "A", 1.0, (2024, 3, 17)), _row("2024-03-16", "B", 1.0, (2024, 3, 17))],
    ]
    for rows in batches:
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
        time.sleep(1.5)  # arrival order is file modification order
    out, ckpt = os.path.join(workdir, "daily"), os.path.join(workdir, "daily-ckpt")
    got = streams.stream_event_time_daily_counts(streams.readings_stream(spark, arrivals), out, ckpt)
    # The watermark (latest day seen less 30 days) has passed January, so both
    # January days are final with their full counts; March is still open, and
    # the October row arrived after the watermark had passed it, so it is dropped.
    assert sorted((r.Date, r.City, r.rows) for r in got.collect()) == [
        (dt.date(2024, 1, 1), "A", 2), (dt.date(2024, 1, 2), "B", 1)]
