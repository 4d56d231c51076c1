"""The log of quality alerts: one entry for each first crossing, also after a replay."""

from __future__ import annotations

import datetime as dt
import os

from climetric.schema import READINGS_COLUMNS, READINGS_SCHEMA
from climetric.streaming import jobs, outages
from climetric.streaming.sinks import KeyedTable


def _arrive(spark, folder, city, source):
    """Ten made-up readings; ``city`` None makes City missing in all of them."""
    values = {"Date": "2020-01-01", "City": city, "source_file": source, "loaded_at": dt.datetime(2020, 1, 2)}
    rows = [tuple(values.get(c, 1.0) for c in READINGS_COLUMNS)] * 10
    spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_are_logged_once_and_survive_a_replay(spark, workdir):
    arrivals, target, checkpoint = (f"{workdir}/{x}" for x in ("arrivals", "alerts", "progress"))

    def run():
        found = jobs.stream_quality_alerts(jobs.readings_stream(spark, arrivals), target, checkpoint)
        log = KeyedTable(f"{target}/alerts", ["source_file", "column_name"]).read(spark)
        return (sorted((r.source_file, r.column_name) for r in found.collect()),
                sorted((r.source_file, r.column_name, r.alerted_batch) for r in log.collect()))

    _arrive(spark, arrivals, None, "a.csv")
    assert run() == ([("a.csv", "City")], [("a.csv", "City", 0)])
    _arrive(spark, arrivals, None, "a.csv")
    _arrive(spark, arrivals, None, "b.csv")
    expected = ([("a.csv", "City"), ("b.csv", "City")], [("a.csv", "City", 0), ("b.csv", "City", 2)])
    assert run() == expected
    # As after a stop between the batch's output and its commit: the last batch runs again.
    os.remove(f"{checkpoint}/commits/2")
    os.remove(f"{checkpoint}/commits/.2.crc")
    assert run() == expected


def test_feed_outages_open_close_and_survive_a_replay(spark, workdir):
    """Made-up feed of two cities: alerts open while a silence lasts and close when it ends,
    and a batch that runs twice changes nothing."""
    places = spark.createDataFrame([("A",), ("B",)], "City string")
    arrivals, target = f"{workdir}/arrivals", f"{workdir}/out"

    def arrive(*rows):
        spark.createDataFrame(
            [(day, city, 1.0, 1.0, 1.0, 1.0, 1000.0, "f.csv", dt.datetime(2024, 1, loaded, tzinfo=dt.timezone.utc))
             for day, city, loaded in rows], READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)

    def run():
        result = outages.stream_feed_outages(jobs.readings_stream(spark, arrivals), places, target,
                                             f"{workdir}/checkpoint")
        return sorted((r.City, r.LastSeen.day, r.ResumedAt and r.ResumedAt.day, r.HoursSilent)
                      for r in result.collect())

    arrive(("2024-01-01", "A", 2), ("2024-01-01", "B", 2), ("2024-01-02", "C", 3))
    assert run() == []
    # An old day is no sign of life, but moves the clock.
    arrive(("2023-01-01", "A", 8), ("2024-01-07", "B", 8))
    assert run() == [("A", 2, None, 144.0), ("B", 2, 8, 144.0)]
    arrive(("2024-01-10", "A", 11), ("2024-01-10", "A", 11), ("2024-01-11", "B", 12))
    closed = [("A", 2, 11, 216.0), ("B", 2, 8, 144.0), ("B", 8, 12, 96.0)]
    assert run() == closed
    # The stream forgets that the last batch was committed, and runs it again.
    for mark in ("2", ".2.crc"):
        os.remove(f"{workdir}/checkpoint/commits/{mark}")
    assert run() == closed
