"""Alerts for cities whose daily feed falls silent.

A reading is a sign of life when it names a registered city and describes a recent day;
late backfills are not. Per city only the last sign of life is remembered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetric.functions.dates import parse_observation_date
from climetric.operators.cleaning import BROADCAST_ROW_LIMIT
from climetric.operators.quality import utc_day
from climetric.schema import CITY, DATE, LOADED_AT
from climetric.session import materialize_counted
from climetric.streaming.sinks import KeyedTable, for_each_batch, run_available

_LAST, _RESUMED = "LastSeen", "ResumedAt"


def _micros(column: str):
    return F.unix_micros(F.col(column))


def stream_feed_outages(readings: DataFrame, places: DataFrame, target: str, checkpoint: str,
                        hours: int = 72, lag_days: int = 7) -> DataFrame:
    """One row per city and silence longer than ``hours``: City, LastSeen, ResumedAt (null
    while it lasts) and HoursSilent, which for an open silence runs to the latest load time.

    Readings arrive in load order, batch after batch; within a batch their order is free.
    Each batch is reduced to a few rows per city before it meets the remembered signs of
    life. An alert is written in the batch in which the silence grows too long, and written
    again, closed, when readings resume. A replayed batch reads only what earlier batches
    left and overwrites its own output, so alerts are neither lost nor repeated.
    """
    spark = readings.sparkSession
    limit = hours * 3_600_000_000
    clock = KeyedTable(f"{target}/clock", ["name"])
    seen = KeyedTable(f"{target}/last_seen", [CITY])
    alerts = KeyedTable(f"{target}/alerts", [CITY, _LAST])
    registry, cities = materialize_counted(places.select(CITY).distinct(), "registered-cities")
    registry = F.broadcast(registry) if cities <= BROADCAST_ROW_LIMIT else registry

    def earlier(table: KeyedTable, batch_id: int, schema: str) -> DataFrame:
        if table.exists(spark):
            return table.read(spark, before=batch_id)
        return spark.createDataFrame([], schema)

    def stretches(batch: DataFrame) -> DataFrame:
        """First and last sign of life per city and stretch of ``hours``, between which there
        can be no silence. All other readings only move the clock; they share one row."""
        day = parse_observation_date(F.col(DATE))
        alive = F.col("registered") & (F.datediff(utc_day(F.col(LOADED_AT)), day) <= lag_days)
        return (batch.join(registry.withColumn("registered", F.lit(True)), CITY, "left")
                .groupBy(F.when(alive, F.col(CITY)).alias(CITY),
                         F.when(alive, F.floor(_micros(LOADED_AT) / F.lit(limit))).alias("stretch"))
                .agg(F.min(LOADED_AT).alias("first"), F.max(LOADED_AT).alias("last")))

    def handle(heard: DataFrame, batch_id: int) -> None:
        before = earlier(seen, batch_id, f"{CITY} string, {_LAST} timestamp")
        signs = heard.where(F.col(CITY).isNotNull()).select(CITY, "first", "last", F.lit(True).alias("new")).unionByName(
            before.select(CITY, F.col(_LAST).alias("first"), F.col(_LAST).alias("last"), F.lit(False).alias("new")))
        so_far = Window.partitionBy(CITY).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
        closed = (signs.select(CITY, F.max("last").over(so_far).alias(_LAST), F.col("first").alias(_RESUMED))
                  .where(_micros(_RESUMED) - _micros(_LAST) > limit))
        last = signs.groupBy(CITY).agg(F.max("last").alias(_LAST), F.max("new").alias("new"))
        now = (heard.select(F.col("last").alias("now"))
               .unionByName(earlier(clock, batch_id, "name string, now timestamp").select("now"))
               .agg(F.max("now").alias("now")))
        known = earlier(alerts, batch_id, f"{CITY} string, {_LAST} timestamp, {_RESUMED} timestamp")
        # Past alerts grow with the feed, so they are not gathered in one place to be broadcast.
        opened = (last.crossJoin(F.broadcast(now)).where(_micros("now") - _micros(_LAST) > limit)
                  .join(known.select(CITY, _LAST).hint("merge"), [CITY, _LAST], "left_anti")
                  .select(CITY, _LAST, F.lit(None).cast("timestamp").alias(_RESUMED)))
        alerts.write_batch(closed.unionByName(opened), batch_id)
        seen.write_batch(last.where("new").drop("new"), batch_id)
        clock.write_batch(now.where("now is not null").select(F.lit("latest load").alias("name"), "now"), batch_id)

    run_available(readings.writeStream.foreachBatch(for_each_batch(handle, stretches)), checkpoint)
    return feed_outages(alerts.read(spark), clock.read(spark))


def feed_outages(alerts: DataFrame, clock: DataFrame) -> DataFrame:
    """The alerts with the length of each silence; open ones last until now."""
    ended = F.coalesce(_micros(_RESUMED), _micros("now"))
    return alerts.crossJoin(F.broadcast(clock.select("now"))).select(
        CITY, _LAST, _RESUMED, ((ended - _micros(_LAST)) / 3_600_000_000).alias("HoursSilent"))
