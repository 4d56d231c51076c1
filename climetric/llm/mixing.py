"""Mixing sources to target weights by dependent rounding of copy numbers.

A source's target over its size is the number of copies each of its documents should
get, a fraction. Rounding each on its own would leave a large source off its target by
chance; here documents are rounded in pairs (the pivotal method). Of two fractions,
one hands mass to the other at random until one of them is whole, and the other meets
the next. Expected copies stay exact, and the sum of copies is kept in every step.
Pairs are formed among documents of like size, so the sum of words is kept as well.

Groups of a few dozen documents are rounded side by side; the one fraction each leaves
goes to the next level, a tree that ends with one document per source. Everything runs
as DataFrame expressions, and random choices come from hashes of the rows, so reruns
agree on any cluster layout.

Defined cases: a null text has size 0 and is never taken; a null source is a source of
its own, the last; rows equal in every column share their copies evenly; an empty table
gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetric.session import materialize

#: A document is taken at most this many times.
MOST_COPIES = 3
#: Documents rounded in one group, on average.
GROUP = 48
#: Fractions this close to a whole number are whole.
EXACT = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the space and U+0009 to U+000D; null is 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").distinct().withColumn(
        "weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def source_targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Each source's target: its share by weight of all words, at most ``MOST_COPIES`` times
    its own; what is above that is shared out again by weight.

    ``sizes`` has source and source_size. Sources are capped in order of cap over weight,
    and the words each unit of weight gets are the most that any number of caps leaves.
    """
    cap = MOST_COPIES * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(above), F.lit(0))
    joined = sizes.join(weights.withColumnRenamed("source", "weighted"),
                        F.col("source").eqNullSafe(F.col("weighted"))).drop("weighted")
    return (joined.withColumn("unit", left / F.sum("weight").over(onward))
            .withColumn("target", F.least(cap.cast("double"),
                                          F.max("unit").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _chance(*columns: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def _met(state: Column, unit: Column) -> Column:
    """One pair: the carried fraction meets the next; one of the two becomes whole."""
    held = state["held"]
    both = held["part"] + unit["part"]
    low = both < 1 - EXACT
    # Below 1 one gives all it has; above, one takes what it lacks.
    unit_goes_on = _chance(held["key"], unit["key"], F.lit("pair")) < F.when(
        low, unit["part"] / both).otherwise((1 - unit["part"]) / F.greatest(2 - both, F.lit(EXACT)))
    rest = F.when(low, both).otherwise(F.greatest(both - 1, F.lit(0.0)))
    done, on = (F.when(unit_goes_on, a).otherwise(b) for a, b in ((held, unit), (unit, held)))
    return F.struct(
        F.struct(on["order"].alias("order"), on["key"].alias("key"), rest.alias("part")).alias("held"),
        F.concat(state["done"], F.array(F.struct(
            done["key"].alias("key"), F.when(low, 0).otherwise(1).alias("more")))).alias("done"))


def _round_groups(units: DataFrame, *by: str) -> DataFrame:
    """Round each group of fractions down to one: columns ``by``, held and done.

    The largest documents meet first, so that what is left belongs to a small one.
    """
    listed = units.groupBy(*by).agg(F.array_sort(F.collect_list("unit")).alias("units"))
    start = F.struct(F.element_at("units", 1).alias("held"),
                     F.expr("cast(array() as array<struct<key: string, more: int>>)").alias("done"))
    rest = F.slice("units", F.lit(2), F.greatest(F.size("units") - 1, F.lit(0)))
    return listed.select(*by, F.aggregate(rest, start, _met).alias("state")).select(*by, "state.*")


def copy_numbers(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """How often the mix takes each document.

    One row per distinct row of ``documents``: key (a hash of all its columns), doc_id,
    source, size (words), rows (how often it occurs), source_size, target and copies (of all
    its occurrences together). ``weights`` has source and weight; by default sources weigh
    1, 2 and 3 in turn.
    """
    columns = sorted(documents.columns)
    sized = documents.select(row_key(*columns).alias("key"), "doc_id", "source",
                             word_count(F.col("text")).alias("size"))
    units = materialize(sized.groupBy("key", "doc_id", "source", "size")
                        .agg(F.count(F.lit(1)).alias("rows")), "mix-documents")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = materialize(source_targets(sizes, weights if weights is not None
                                         else cyclic_weights(units)), "mix-targets")
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    wanted = F.when(F.col("source_size") > 0, F.least(
        F.lit(float(MOST_COPIES)), F.col("target") / F.col("source_size"))).otherwise(0.0) * F.col("rows")
    planned = (units.withColumn("source_key", source)
               .join(targets.withColumn("source_key", source).drop("source"), "source_key")
               .withColumn("wanted", F.when(F.col("size") > 0, wanted).otherwise(0.0))
               .withColumn("base", F.floor(F.col("wanted") + EXACT))
               .withColumn("part", F.greatest(F.col("wanted") - F.col("base"), F.lit(0.0)))
               .withColumn("scale", F.floor(4 * F.log2(F.greatest("size", F.lit(1)))).cast("int")))
    split = planned.where(F.col("part") > EXACT)
    groups = materialize(split.groupBy("source_key", "scale").agg(
        F.ceil(F.count(F.lit(1)) / GROUP).alias("groups")), "mix-groups")
    level = split.join(groups, ["source_key", "scale"]).select(
        "source_key", "scale", F.pmod(F.xxhash64("key"), "groups").alias("part_of"),
        F.struct((-F.col("size")).alias("order"), "key", "part").alias("unit"))
    most = groups.agg(F.max("groups")).first()[0] or 0
    rounded = []
    while most:
        state = materialize(_round_groups(level, "source_key", "scale", "part_of"), "mix-level")
        rounded.append(state.select(F.explode("done").alias("d")).select("d.*"))
        level = state.select("source_key", "scale", F.floor(F.col("part_of") / GROUP).alias("part_of"),
                             F.col("held").alias("unit"))
        most = 0 if most == 1 else -(-most // GROUP)
    last = materialize(_round_groups(level, "source_key"), "mix-level")
    rounded += [last.select(F.explode("done").alias("d")).select("d.*"),
                last.select("held.key", (_chance(F.col("held.key"), F.lit("last"))
                                         < F.col("held.part")).cast("int").alias("more"))]
    more = rounded[0]
    for part in rounded[1:]:
        more = more.union(part)
    return (planned.join(more, "key", "left")
            .withColumn("copies", (F.col("base") + F.coalesce("more", F.lit(0))).cast("long"))
            .select("key", "doc_id", "source", "size", "rows", "source_size", "target", "copies"))


def row_key(*columns: str) -> Column:
    """A 128-bit hash of a row, as text."""
    return F.concat_ws("-", *(F.hex(F.xxhash64(F.lit(seed), *(
        F.struct(F.col(c).isNull(), F.col(c)) for c in columns))) for seed in (1, 2)))


def taken_words(copies: DataFrame) -> DataFrame:
    """One row per document from ``copy_numbers``: its size and the words the mix takes."""
    place = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("place")
    share = F.floor(F.col("copies") / F.col("rows")) + \
        (F.col("place") <= F.col("copies") % F.col("rows")).cast("long")
    return copies.select("*", place).select(
        "doc_id", "size", "source_size", "target", (share * F.col("size")).alias("taken"))


def mix(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The mix itself: each document, with all its columns, as often as it is taken."""
    copies = copy_numbers(documents, weights).where("copies > 0").select(
        F.col("key").alias("taken_key"), "copies")
    columns = sorted(documents.columns)
    marked = documents.select(F.struct("*").alias("document"), row_key(*columns).alias("own_key"))
    return (marked.join(copies, F.col("own_key") == F.col("taken_key"))
            .dropDuplicates(["taken_key"])
            .select("document", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("document.*"))
