"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from climetric.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component``.

    ``links`` has two columns of one type, the ends of each link; a component is named
    by its smallest node. Every round replaces links so that nodes point to the smallest
    node around them, first for the larger neighbours and then for the smaller ones,
    which shortens chains to a logarithmic number of rounds. The loop ends only when a
    round changes nothing. No neighbourhood is gathered in one place: each round is a
    minimum per node, joined back.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    edges, state = _round_end(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        far = (both.join(least, "u").where("v > u")
               .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v"))
        near = far.groupBy("u").agg(F.min("v").alias("m"))
        edges, after = _round_end(
            far.join(near, "u").select(F.explode(F.array(
                F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
            )).alias("e")).select("e.*").where("u != v").distinct())
        if after == state:
            break
        state = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _round_end(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as a stored table, and a summary that differs when they differ."""
    spark, path = edges.sparkSession, scratch_path(edges.sparkSession, "component-links")
    mixed, seen = F.xxhash64("u", "v"), Observation()
    edges.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(mixed, 24)).alias("high"),
                  F.sum(mixed.bitwiseAND(0xFFFFFF)).alias("low")).write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path), tuple(seen.get.values())
