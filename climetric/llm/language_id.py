"""Language identification of whole texts, with spans for mixed-language ones.

A word is a run of letters. Its script leaves only the languages written in it as
candidates; for each, the word scores the summed log-likelihood of its character
trigrams. A Viterbi pass over the words of a text, in which a change of language
costs a fixed penalty, labels each word, and runs of one label are the spans.

The trigram counts come from labelled rows, at most ``rows_per_language`` of each
language, drawn by a hash of their text. Defined cases: a null text, or one without
letters, is ``und`` with score 0 and no spans; letters of a script that no learned
language uses take the language around them, or the most frequent one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climetric.llm.word_arrays import mixed, steps

UNDETERMINED = "und"
#: Trigrams are counted in this many slots by their hash.
SLOTS = 1 << 16
#: Share of a language's letters above which a script counts as its own.
SCRIPT_SHARE = 0.01
SWITCH_PENALTY = 12.0
_CODES = 0x33480
_RESULT = ("lang_pred string, score double, "
           "spans array<struct<begin: int, end: int, lang: string>>")
_SPAN = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Per code point: script number (0: not a letter) and lower-case form; the scripts.

    A letter's script is the first word of its Unicode name.
    """
    scripts, lower, names = np.zeros(_CODES, np.uint8), np.arange(_CODES, dtype=np.uint32), {}
    for code in range(_CODES):
        letter = chr(code)
        if unicodedata.category(letter)[0] == "L":
            name = unicodedata.name(letter, "OTHER").split(" ")[0].split("-")[0]
            scripts[code] = min(255, names.setdefault(name, len(names) + 1))
            small = letter.lower()
            lower[code] = ord(small) if len(small) == 1 else code
    return scripts, lower, list(names)


@dataclass
class _Letters:
    """Letter runs of a column of texts, and the trigram slot around every character."""

    slots: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray


def _words(texts: pa.Array) -> _Letters:
    script_of, lower_of, _ = _letters()
    sizes = np.asarray(pc.fill_null(pc.utf8_length(texts), 0), np.int64)
    # One separator follows each text, so no word or trigram spans two texts.
    joined = "\n".join(x or "" for x in texts.to_pylist()) + "\n"
    codes = np.minimum(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4"), _CODES - 1)
    offsets = np.concatenate(([0], np.cumsum(sizes + 1)))
    scripts = script_of[codes]
    letter = scripts > 0
    lower = np.where(letter, lower_of[codes], 0).astype(np.uint64)
    grams = lower << np.uint64(20)
    grams[1:] |= lower[:-1] << np.uint64(40)
    grams[:-1] |= lower[1:]
    before = np.concatenate(([False], letter[:-1]))
    starts = np.flatnonzero(letter & ~before)
    ends = np.flatnonzero(~letter & before)
    return _Letters((mixed(grams) % np.uint64(SLOTS)).astype(np.int64), scripts, starts, ends,
                    np.searchsorted(starts, offsets), offsets)


@dataclass
class LanguageModel:
    """Languages, most frequent first; trigram weights [slot, language]; scripts they use."""

    languages: list[str]
    weights: np.ndarray
    uses: np.ndarray


def train_language_model(labelled: DataFrame, rows_per_language: int = 5000) -> LanguageModel:
    """Learn from the columns text and lang; rows where either is null are passed over."""
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros((256, 0), bool))
    shares = F.create_map(*(F.lit(x) for k, n in sizes.items()
                            for x in (k, min(1.0, rows_per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(draw < F.element_at(shares, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = SLOTS + 256
        totals = np.zeros((len(languages), width), np.int64)
        number = {x: i for i, x in enumerate(languages)}
        for batch in batches:
            texts = batch.column("text")
            own = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
            for begin, end in steps(texts):
                found = _words(texts[begin:end])
                at = np.flatnonzero(found.scripts)
                lang = own[begin:end][np.searchsorted(found.offsets, at, "right") - 1] * width
                for column in (found.slots[at], SLOTS + found.scripts[at].astype(np.int64)):
                    totals += np.bincount(lang + column, minlength=totals.size).reshape(totals.shape)
        lang, column = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(column), pa.array(totals[lang, column])],
            names=["lang", "slot", "n"])

    # At most one row for each language and slot, whatever the size of the table.
    rows = (sample.mapInArrow(count, "lang long, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((SLOTS + 256, len(languages)))
    counts[rows["slot"], rows["lang"]] = rows["n"]
    trigrams, scripts = counts[:SLOTS], counts[SLOTS:]
    logs = np.log((trigrams + 0.5) / (trigrams.sum(0) + 0.5 * SLOTS))
    # Slots that no language has seen say nothing.
    logs[trigrams.sum(1) == 0] = 0
    return LanguageModel(languages, (logs - logs.mean(1, keepdims=True)).astype(np.float32),
                         scripts > SCRIPT_SHARE * np.maximum(1, scripts.sum(0)))


def _viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word; all texts advance together, word by word."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, sizes = first[:-1][order], counts[order]
    labels = np.zeros(len(scores), np.int16)
    came = np.full(scores.shape, -1, np.int16)
    longest = int(sizes[0]) if len(sizes) else 0
    going = np.searchsorted(-sizes, -np.arange(longest), "left")
    best = scores[begins[:going[0]]].copy() if longest else scores[:0]
    last = np.zeros(len(begins), np.int16)
    for step in range(1, longest):
        now = going[step]
        if now < len(best):
            last[now:len(best)] = best[now:].argmax(1)
            best = best[:now]
        at = begins[:now] + step
        top = best.argmax(1)
        moved = (best[np.arange(now), top] - penalty)[:, None]
        came[at] = np.where(moved > best, top[:, None], -1)
        best = np.maximum(best, moved) + scores[at]
    last[:len(best)] = best.argmax(1) if len(best) else 0
    for step in range(longest - 1, -1, -1):
        now = going[step]
        at = begins[:now] + step
        labels[at] = last[:now]
        back = came[at, last[:now]]
        last[:now] = np.where(back >= 0, back, last[:now])
    return labels


def _label(texts: pa.Array, model: LanguageModel) -> list[pa.Array]:
    found, kinds = _words(texts), len(model.languages)
    n, words = len(texts), len(found.starts)
    if not words or not kinds:
        return [pa.array([UNDETERMINED] * n), pa.array(np.zeros(n)),
                pa.array([[]] * n, pa.list_(_SPAN))]
    bounds = np.stack((found.starts, found.ends), 1).ravel()
    scores = np.stack([np.add.reduceat(model.weights[:, k][found.slots], bounds)[::2]
                       for k in range(kinds)], 1)
    fits = model.uses[found.scripts[found.starts]]
    some = fits.any(1, keepdims=True)
    scores = np.where(some, np.where(fits, scores, -1e4), 0)
    labels = _viterbi(scores, found.first, SWITCH_PENALTY)
    text_of = np.repeat(np.arange(n), np.diff(found.first))
    letters = np.bincount(text_of * kinds + labels, weights=found.ends - found.starts,
                          minlength=n * kinds).reshape(n, kinds)
    has = letters.any(1)
    pick = letters.argmax(1)
    own = np.stack([np.bincount(text_of, weights=scores[:, k], minlength=n)
                    for k in range(kinds)], 1)
    odds = np.exp(np.clip(own - own.max(1, keepdims=True), -50, 0))
    sure = odds[np.arange(n), pick] / odds.sum(1)
    share = letters[np.arange(n), pick] / np.maximum(1, letters.sum(1))
    # The share of letters in the language; for pure texts, how surely it beats the others.
    score = np.where(has, np.where(share < 1, share, sure), 0.0)
    opens = np.flatnonzero(np.concatenate(([True], (labels[1:] != labels[:-1])
                                           | (text_of[1:] != text_of[:-1]))))
    closes = np.append(opens[1:], words) - 1
    names = np.array(model.languages, dtype=object)
    base = found.offsets[text_of[opens]]
    spans = pa.StructArray.from_arrays(
        [pa.array((found.starts[opens] - base).astype(np.int32)),
         pa.array((found.ends[closes] - base).astype(np.int32)),
         pa.array(names[labels[opens]], pa.string())], fields=list(_SPAN))
    lists = np.searchsorted(text_of[opens], np.arange(n + 1)).astype(np.int32)
    return [pa.array(np.where(has, names[pick], UNDETERMINED), pa.string()), pa.array(score),
            pa.ListArray.from_arrays(pa.array(lists), spans)]


def label_languages(texts: DataFrame, model: LanguageModel,
                    keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with each text's lang_pred, score (0 to 1) and spans.

    Only the text is looked at. Kept columns named like a result give way to it.
    """
    schema = StructType.fromDDL(_RESULT)
    kept = [x for x in keep if x not in schema.names]
    extra = [] if "text" in kept else ["text"]
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            for begin, end in steps(column):
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(kept))]
                    + _label(column[begin:end], shared.value), names=[*kept, *schema.names])

    source = texts.select(*kept, *extra)
    return source.mapInArrow(label, StructType(source.schema.fields[:len(kept)] + schema.fields))
