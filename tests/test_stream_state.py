"""What streams remember between batches, and where."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from climetric.schema import READINGS_SCHEMA
from climetric.streaming import jobs
from climetric.streaming.sinks import for_each_batch


@pytest.fixture()
def arrivals(spark, workdir):
    # Made-up readings in two batches; the first row comes again in the second one.
    for days in ((1, 2), (1, 3)):
        rows = [(f"2024-01-0{d}", "A", 1.0, None, -0.0, 5.0, float("nan"), "a.csv",
                 dt.datetime(2024, 1, d, 12, tzinfo=dt.timezone.utc)) for d in days]
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
    return jobs.readings_stream(spark, f"{workdir}/in")


def test_summary_keeps_no_state_in_memory(arrivals, workdir):
    found = jobs.stream_monthly_summary(arrivals, f"{workdir}/out", f"{workdir}/progress")
    assert [(r.City, r.AvgTemperature) for r in found.collect()] == [("A", 1.0)]
    assert not os.path.exists(f"{workdir}/progress/state")


def test_alerts_keep_no_state_in_memory(arrivals, workdir):
    found = jobs.stream_quality_alerts(arrivals, f"{workdir}/out", f"{workdir}/progress")
    assert [(r.column_name, r.rows) for r in found.collect()] == [("Rainfall", 4)]
    assert not os.path.exists(f"{workdir}/progress/state")


def test_dedup_keeps_no_state_in_memory_and_survives_a_replay(arrivals, workdir):
    def run():
        found = jobs.stream_dedup_readings(arrivals, f"{workdir}/out", f"{workdir}/progress")
        return sorted(r.Date for r in found.collect())

    assert run() == ["2024-01-01", "2024-01-02", "2024-01-03"]
    assert not os.path.exists(f"{workdir}/progress/state")
    # As after a stop between the batch's output and its commit: the last batch runs again.
    for mark in ("1", ".1.crc"):
        os.remove(f"{workdir}/progress/commits/{mark}")
    assert run() == ["2024-01-01", "2024-01-02", "2024-01-03"]


def test_event_time_counts_keep_their_state_on_disk(spark, arrivals, workdir):
    jobs.stream_event_time_daily_counts(arrivals, f"{workdir}/out", f"{workdir}/progress")
    with open(f"{workdir}/progress/offsets/0", encoding="utf-8") as progress:
        assert "RocksDBStateStoreProvider" in progress.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_reduced_batch_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize([(1,), (1,), (2,)], 1).map(seen), "k int")
    got = []
    for_each_batch(lambda kept, _: got.extend([kept.count(), kept.agg({"k": "sum"}).first()[0]]),
                   lambda rows: rows.distinct())(batch, 0)
    assert got == [2, 3]
    assert read.value == 3
