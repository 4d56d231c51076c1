"""The flagship plan: pruned scans, a checked broadcast, no Python evaluation."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from climetric.operators import cleaning, geo, quality, sketches, summary
from climetric.plans import summaries
from climetric.sources import files, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf001):
    df = summaries.monthly_city_summary(spark, sf001)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("readings.parquet") == 1
    assert ("ReadSchema: struct<Date:string,City:string,Temperature:double,Rainfall:double,"
            "Humidity:double>") in plan


def test_means_join_shuffles_above_the_broadcast_limit(spark, sf001):
    raw = tables.readings(spark, sf001)
    small = summary.monthly_summary(cleaning.clean_observations(raw))
    big = summary.monthly_summary(cleaning.clean_observations(raw, max_broadcast_rows=0))
    assert "BroadcastHashJoin" not in _plan(big.select("City"))
    assert sorted(map(str, small.collect())) == sorted(map(str, big.collect()))


def test_few_but_wide_groups_are_not_broadcast(spark, monkeypatch):
    rows = spark.range(20).selectExpr("cast(id % 4 as string) AS k", "id")
    stats = spark.range(4).selectExpr("cast(id as string) AS k", "repeat('x', 1000) AS label")
    joined = cleaning.attach_group_stat(rows, stats, ["k"])
    assert "Broadcast" in joined._jdf.queryExecution().toString()
    monkeypatch.setattr(cleaning, "BROADCAST_BYTE_LIMIT", 3000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = cleaning.attach_group_stat(rows, stats, ["k"])
        assert "BroadcastHashJoin" not in wide._jdf.queryExecution().toString()
        assert sorted(wide.collect()) == sorted(joined.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_snapshot_of_one_file_is_in_order(spark, workdir):
    table = spark.range(5000).selectExpr("(id * 7919) % 5000 AS k").repartition(8)
    path = files.write_snapshot(table, workdir, "2024-01-01", sort_keys=("k",))
    stored = [p for p in os.listdir(path) if p.endswith(".parquet")]
    assert len(stored) == 1
    assert pq.read_table(os.path.join(path, stored[0])).column("k").to_pylist() == list(range(5000))


def test_neighbours_meet_without_moving_their_values(spark, sf001):
    check = geo.neighbor_temperature_check(tables.readings(spark, sf001), tables.places(spark, sf001))
    plan = _plan(check)
    assert plan.count("Exchange hashpartitioning(") == 1
    assert "Exchange hashpartitioning(Date" in plan


def test_whole_rows_are_dealt_out_before_they_are_grouped(spark, sf001):
    raw = tables.readings(spark, sf001)
    for grouped in (quality.dedup_readings(raw), sketches.stratified_sample(raw)):
        below_first_aggregate = _plan(grouped).rsplit("HashAggregate", 1)[1]
        assert "REBALANCE" in below_first_aggregate
