"""Components of long chains, and persistent tables after a run that was stopped."""

from __future__ import annotations

import os
import random

from climetric.operators.graph import connected_components
from climetric.plans import jobs
from climetric.sources import files as file_sinks
from climetric.streaming.sinks import KeyedTable
from pyspark.sql import functions as F


def test_components_of_chains_and_stars(spark):
    names = [f"n{i:04d}" for i in range(500)]
    random.Random(1).shuffle(names)
    links = list(zip(names[:300], names[1:301])) + [(names[400], x) for x in names[401:]] + [("x", "x")]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a string, b string")).collect()}
    chain, star = names[:301], names[400:]
    assert {found[x] for x in chain} == {min(chain)} and {found[x] for x in star} == {min(star)}
    assert len(found) == len(chain) + len(star)


def _stopped_write(folder: str) -> None:
    """What a first write leaves that was stopped before its commit."""
    os.makedirs(f"{folder}/_temporary/0")


def test_loads_and_merges_restart_after_a_stopped_first_commit(spark, sf0001, workdir):
    _stopped_write(f"{workdir}/load/manifest")
    whole = jobs.incremental_landing_load(spark, sf0001)
    assert jobs.incremental_landing_load(spark, sf0001, f"{workdir}/load").count() == whole.count()
    _stopped_write(f"{workdir}/table/_cutoffs")
    merged = jobs.upsert_monthly_summary(spark, sf0001, table_dir=f"{workdir}/table")
    assert merged.count() == jobs.upsert_monthly_summary(spark, sf0001).count()


def test_counts_ignore_a_stopped_first_batch(spark, workdir):
    table = KeyedTable(f"{workdir}/counts", ["k"])
    _stopped_write(f"{workdir}/counts/log/batch={0:020d}")
    counts = spark.createDataFrame([("a", 2)], "k string, n long")
    for batch in (0, 1, 1):
        table.add_counts(counts, batch)
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 4)]


def test_csv_export_keeps_outer_spaces(spark, workdir):
    rows = [(" Pune ", " 2020-01-01"), ("Pune", "2020-01-02 ")]
    df = spark.createDataFrame(rows, "City string, Date string")
    file_sinks.export_csv_by_key(df, f"{workdir}/out", "folder", F.lower(F.trim("City")))
    back = spark.read.csv(f"{workdir}/out", header=True).select("City", "Date")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
