"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A text's features are its distinct runs of five words, all of weight 1: how often a text
repeats a run does not count, neither here nor in the exact comparison. Each feature
sends a Poisson process of arrivals, at a rate equal to its weight, to the registers of
the signature, and a register keeps its earliest arrival. Two texts agree in a register
with a probability equal to the Jaccard similarity of their sets of runs.
A feature stops once its next arrival is later than every register's.

Equal texts are one class from the start. Of different texts, those that agree in a
whole band of registers are candidates. Within each band value every text is
compared with that value's hub, not with every other text, so a value shared by a
third of all texts costs one comparison each. Candidates are linked when the Jaccard
similarity of their sets of runs is high enough, and classes are the connected
components. Where a band value then still holds several classes, its texts are looked up
by their rarest runs. Similar texts have one of these in common whatever else they hold,
so every pair that hubs left apart is found, also among many texts that share a passage.

Defined cases: a text of one to four words has one feature, the whole text; a text
without words (null, empty, white space) is like no other and stays alone; repeated
rows and repeated or null doc_ids keep one result row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.llm.word_arrays import mixed, runs, span_hashes, steps, words_of
from climetric.operators.graph import connected_components
from climetric.session import materialize, materialize_counted

RUN_WORDS = 5
SIMILARITY = 0.8
#: A pair at similarity 0.8 shares at least one of 25 bands with probability 0.99995.
BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Turns with hubs before the rest is looked up, and hubs per band value from the second turn on.
HUB_TURNS, LATER_HUBS = 2, 12
#: Texts, about, whose runs tell which runs are common.
SAMPLED_TEXTS = 20_000


def signatures(elements: np.ndarray, weights: np.ndarray, text_of: np.ndarray,
               texts: int) -> np.ndarray:
    """ProbMinHash signature [text, register] of weighted elements."""
    times = np.full(texts * REGISTERS, np.inf)
    kept = np.zeros(texts * REGISTERS, np.uint64)
    arrival = np.zeros(len(elements))
    state = elements
    while len(elements):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        arrival = arrival - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights
        at = text_of * REGISTERS + (mixed(state) % np.uint64(REGISTERS)).astype(np.int64)
        sooner = np.flatnonzero(arrival < times[at])
        np.minimum.at(times, at[sooner], arrival[sooner])
        won = sooner[arrival[sooner] == times[at[sooner]]]
        kept[at[won]] = elements[won]
        latest = times.reshape(texts, REGISTERS).max(1)
        going = arrival < latest[text_of]
        elements, weights, text_of, arrival, state = (
            x[going] for x in (elements, weights, text_of, arrival, state))
    return kept.reshape(texts, REGISTERS)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text two hashes of all its words; per distinct run its text and hash."""
    words = words_of(column)
    hashes, counts, first = words.hashes(), words.counts, words.first
    whole = span_hashes(hashes, first[:-1], first[1:])
    second = span_hashes(mixed(hashes), first[:-1], first[1:])
    found, begins = runs(hashes, first, RUN_WORDS)
    text_of = words.text_of[begins]
    short = np.flatnonzero((counts > 0) & (counts < RUN_WORDS))
    # Text number and hash in one integer, so one sort finds the distinct runs of each text.
    keys = np.concatenate((text_of, short)).astype(np.uint64) << np.uint64(40)
    keys |= np.concatenate((found, whole[short])) >> np.uint64(24)
    return whole, second, np.unique(keys)


def fingerprint_texts(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, two hashes of all its words, the hashes of its
    distinct runs, and one value per band. ``whole`` is null for a text without words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for begin, end in steps(texts):
                n = end - begin
                whole, second, keys = _features(texts[begin:end])
                text_of = (keys >> np.uint64(40)).astype(np.int64)
                runs_of = keys & np.uint64((1 << 40) - 1)
                found = signatures(mixed(runs_of), np.ones(len(keys)), text_of, n)
                values = found.reshape(-1)
                edges = np.arange(0, len(values) + 1, BAND_REGISTERS)
                bands = span_hashes(values, edges[:-1], edges[1:]).view(np.int64)
                at = np.searchsorted(text_of, np.arange(n + 1))
                none = np.diff(at) == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[begin:end], batch.column("text_hash")[begin:end],
                     pa.array(whole.view(np.int64), mask=none), pa.array(second.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)),
                                              pa.array(runs_of.astype(np.uint32).view(np.int32))),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands))],
                    names=["doc_id", "text_hash", "whole", "second", "runs", "bands"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        scan, "doc_id long, text_hash long, whole long, second long, runs array<int>, bands array<long>")


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, text_hash, class_id, class_size and keep.

    ``class_id`` is the smallest doc_id of the class, ``keep`` marks one document of
    each class (that with the smallest doc_id), and ``text_hash`` is Spark's
    xxhash64 of the text, to find the row again where doc_ids repeat.
    """
    prints = materialize(fingerprint_texts(documents).select(
        "*", F.monotonically_increasing_id().alias("row"), F.size("runs").alias("n")), "fingerprints")
    texts = prints.where("whole is not null").groupBy("whole", "second").agg(F.min("row").alias("row"))
    texts = materialize(texts, "distinct-texts")
    classes = _classes(prints, texts, similarity)
    # Text without words has no entry in texts, and so is a class of its own row.
    rows = (prints.select("row", "doc_id", "text_hash", "whole", "second")
            .join(texts.select("whole", "second", F.col("row").alias("node")), ["whole", "second"], "left")
            .join(classes, "node", "left")
            .withColumn("component", F.coalesce("component", "node", "row")))
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    best = rows.groupBy("component").agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("class_size"))
    return rows.join(best, "component").select(
        "doc_id", "text_hash", F.col("best.doc_id").alias("class_id"), "class_size",
        (F.col("row") == F.col("best.row")).alias("keep"))


def _classes(prints: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The class (component) of every different text (node) that is linked to another."""
    values = materialize(
        prints.select("row", "n", "bands").join(texts.select("row"), "row")
        .select("row", "n", F.posexplode("bands").alias("band", "value")), "bands")
    shared = (values.groupBy("band", "value").agg(F.count(F.lit(1)).alias("texts"))
              .where("texts > 1").drop("texts"))
    values = materialize(values.join(shared, ["band", "value"]), "shared-bands")
    held = materialize(prints.select("row", "runs").join(values.select("row").distinct(), "row"),
                       "candidate-runs")
    other = held.select(F.col("row").alias("hub"), F.col("runs").alias("hub_runs"))
    common = F.size(F.array_intersect("runs", "hub_runs"))
    members, classes = values.withColumn("class", F.col("row")), None
    for turn in range(HUB_TURNS + 1):
        pairs = (_hub_pairs(members, similarity, turn) if turn < HUB_TURNS
                 else _remaining_pairs(members, held, similarity))
        links, found = materialize_counted(
            pairs.join(held, "row").join(other, "hub")
            .where(common >= similarity * (F.size("runs") + F.size("hub_runs") - common))
            .select("class", "hub_class"), "near-links")
        if not found:
            continue
        # Links join whole classes, so each turn's graph is only as large as what it found.
        merged = connected_components(links)
        if classes is None:
            classes = merged
        else:
            joined = merged.select(F.col("node").alias("component"), F.col("component").alias("into"))
            moved = classes.join(joined, "component", "left").select(
                "node", F.coalesce("into", "component").alias("component"))
            classes = materialize(moved.union(merged.join(classes, "node", "left_anti")), "classes")
        if turn == HUB_TURNS:
            break
        members = materialize(values.join(classes.withColumnRenamed("node", "row"), "row", "left")
                              .select("row", "n", "band", "value", F.coalesce("component", "row").alias("class")),
                              "classed-bands")
    return classes if classes is not None else texts.select(
        F.col("row").alias("node"), F.col("row").alias("component")).limit(0)


def _hub_pairs(members: DataFrame, similarity: float, turn: int) -> DataFrame:
    """Texts with drawn texts of other classes that share a band value."""
    # Sets of too different sizes cannot be similar, whatever they share.
    like_size = F.least("n", "hub_n") >= similarity * F.greatest("n", "hub_n")
    # One hub settles most texts; the few left are compared with several at once.
    member = F.struct(F.col("row").alias("hub"), F.col("class").alias("hub_class"), F.col("n").alias("hub_n"))
    chosen = [F.min_by(member, F.xxhash64("row", "band", F.lit(turn), F.lit(i)))
              for i in range(LATER_HUBS if turn else 1)]
    hubs = (members.groupBy("band", "value")
            .agg(F.array(*chosen).alias("hubs"), F.min("class").alias("low"), F.max("class").alias("high"))
            .where("low != high").select("band", "value", F.explode(F.array_distinct("hubs")).alias("h"))
            .select("band", "value", "h.*"))
    return (members.join(hubs, ["band", "value"]).where("class != hub_class").where(like_size)
            .select("row", "hub", "class", "hub_class").distinct())


def _remaining_pairs(members: DataFrame, held: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different classes that can be similar, of texts in band values with several classes.

    With the runs of all texts in one order, similar texts have their first common run near
    the beginning of both: what follows it must hold all that they share.
    """
    several = (members.groupBy("band", "value").agg(F.min("class").alias("low"), F.max("class").alias("high"))
               .where("low != high").select("band", "value"))
    texts, count = materialize_counted(
        members.join(several, ["band", "value"], "left_semi").select("row", "class").distinct(), "open-texts")
    first = _first_runs(texts.join(held, "row"), count, similarity)
    # The shorter text of a pair, or either of two equally long ones, has it earlier still.
    text = F.struct("n", F.col("row").alias("hub"), "place")
    shorter = (first.where(F.col("place") <= (1 - similarity) / (1 + similarity) * F.col("n") + 1e-6)
               .groupBy("run", F.col("class").alias("hub_class")).agg(F.collect_list(text).alias("hubs")))

    def fits(hub: Column) -> Column:
        left = F.least(F.col("n") - F.col("place"), hub["n"] - hub["place"])
        return ((F.struct(hub["n"], hub["hub"]) < F.struct("n", "row"))
                & (left >= similarity / (1 + similarity) * (F.col("n") + hub["n"]) - 1e-6))

    return (first.join(shorter, "run").where("class != hub_class")
            .select("row", "class", "hub_class", F.explode(F.filter("hubs", fits)).alias("h"))
            .select("row", "h.hub", "class", "hub_class").distinct())


def _first_runs(texts: DataFrame, count: int, similarity: float) -> DataFrame:
    """The runs of each text that can be the first it shares with a similar one, and their places.

    Rare runs come first. Any order finds all pairs; this one keeps apart texts that share
    only what many texts hold.
    """
    share = min(1.0, SAMPLED_TEXTS / max(count, 1))
    sample = texts.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < share * 1_000_000)
    common = (sample.select(F.explode("runs").alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("texts"))
              .where(F.col("texts") >= max(2.0, share * count / 1000)).toArrow())
    runs_known, often = (common.column(x).to_numpy() for x in ("run", "texts"))
    order = np.argsort(runs_known)
    shared = texts.sparkSession.sparkContext.broadcast((runs_known[order], often[order]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = shared.value
        for batch in batches:
            column = batch.column("runs")
            found, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            held_by = np.zeros(len(found), np.int64)
            if len(known):
                slots = np.minimum(np.searchsorted(known, found), len(known) - 1)
                held_by = np.where(known[slots] == found, often[slots], 0)
            by_text = np.lexsort((found, held_by, text_of))
            place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = np.flatnonzero(place <= (1 - similarity) * sizes[text_of] + 1e-6)
            row = pa.array(text_of[kept])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(row), batch.column("class").take(row),
                 pa.array(sizes[text_of[kept]].astype(np.int32)), pa.array(found[by_text[kept]]),
                 pa.array(place[kept].astype(np.int32))], names=["row", "class", "n", "run", "place"])

    return texts.select("row", "class", "runs").mapInArrow(
        scan, "row long, class long, n int, run int, place int")


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, less all but one of each class."""
    kept = (near_duplicate_classes(documents, similarity).where("keep")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")))
    marked = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("own_id"),
                              F.xxhash64("text").alias("own_hash"))
    same = (F.coalesce("own_id", F.lit(0)) == F.coalesce("kept_id", F.lit(0))) & \
        F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_hash") == F.col("kept_hash"))
    return marked.join(kept, same).dropDuplicates(["kept_id", "kept_hash"]).select("document.*")
