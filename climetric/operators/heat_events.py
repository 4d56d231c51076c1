"""Regional heat events: heat spells of nearby cities that overlap in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.operators.geo import directed_edges, nearby_city_pairs
from climetric.operators.graph import connected_components
from climetric.operators.timeseries import heat_spell_runs
from climetric.schema import CITY
from climetric.session import materialize


def overlapping_spells(spells: DataFrame, edges: DataFrame) -> DataFrame:
    """Links between spells (columns ``spell`` and ``other``) of neighbouring cities that
    share a day.

    Spells are filed under every month they touch, so a spell meets only the neighbours'
    spells of its own months. The month in which both are under way for the first time
    gives the link, so each is found once.
    """
    months = spells.select(
        "spell", CITY, "StartDate", "EndDate",
        F.explode(F.sequence(F.trunc("StartDate", "month"), F.trunc("EndDate", "month"),
                             F.expr("interval 1 month"))).alias("month"))
    others = months.select(F.col("spell").alias("other"), F.col(CITY).alias("Neighbor"), "month",
                           F.col("StartDate").alias("__start"), F.col("EndDate").alias("__end"))
    both = F.greatest("StartDate", "__start")
    return (months.join(edges, CITY).join(others, ["Neighbor", "month"])
            .where((F.col("spell") < F.col("other")) & (both <= F.least("EndDate", "__end"))
                   & (F.trunc(both, "month") == F.col("month")))
            .select("spell", "other"))


def regional_heat_events(kept: DataFrame, places: DataFrame, radius_km: float = 50.0,
                         threshold: float = 35.0, min_days: int = 3) -> DataFrame:
    """One row per largest set of heat spells joined by chains of links.

    A spell is named by its first day and city, so the smallest name in a chain is the
    event's first day and first city.
    """
    name = F.concat(F.col("StartDate").cast("string"), F.lit(" "), F.col(CITY))
    spells = materialize(heat_spell_runs(kept, threshold, min_days)
                         .join(places.select(CITY), CITY, "left_semi")
                         .withColumn("spell", name), "heat-spells")
    edges = directed_edges(nearby_city_pairs(places, radius_km))
    linked = connected_components(overlapping_spells(spells, edges))
    member = spells.join(linked, F.col("spell") == F.col("node"), "left").withColumn(
        "event", F.coalesce("component", "spell"))
    # Cities are counted in two steps, since one event may span most spells.
    by_city = member.groupBy("event", CITY).agg(
        F.max("EndDate").alias("EndDate"), F.sum("Days").alias("city_days"), F.max("Peak").alias("Peak"))
    events = by_city.groupBy("event").agg(
        F.max("EndDate").alias("EndDate"), F.count(F.lit(1)).alias("cities"),
        F.sum("city_days").cast("bigint").alias("city_days"), F.max("Peak").alias("Peak"))
    start = F.to_date(F.substring("event", 1, 10))
    return events.select(
        start.alias("StartDate"), F.expr("substring(event, 12)").alias("FirstCity"), "EndDate",
        (F.datediff("EndDate", start) + 1).cast("int").alias("Days"), "cities", "city_days", "Peak")
