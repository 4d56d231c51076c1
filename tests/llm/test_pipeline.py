"""The whole corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from climetric.llm import token_files

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the cat and this dog were here with that other one which had what they would have",
         "de": "der hund und die katze waren nicht hier aber sie haben auch noch einen anderen gesehen"}


def _text(lang: str, number: int) -> str:
    words = WORDS[lang].split()
    return " ".join(words[(i * i * number + i * 7 + number) % len(words)] + ("" if i % 4 else f" n{number}x{i}")
                    for i in range(120))


def test_every_stage_takes_its_share(spark, workdir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    item = " ".join(f"question{i}" for i in range(20))
    texts = {i: (_text(lang, i), lang) for i, lang in enumerate(["en", "de"] * 20)}
    texts[100] = (texts[0][0], "en")                           # an exact copy
    texts[101] = (texts[1][0].replace("n1x40", "edited"), "de")  # a near copy
    texts[102] = (_text("en", 77) + " " + item, "en")          # a benchmark leak
    texts[103] = ("12 345 -- 6", None)                         # no letter
    texts[104] = (WORDS["en"] + " " + WORDS["de"], None)       # two languages in equal parts
    texts[105] = (None, "en")
    rows = [(i, text, lang, "ab"[i % 2], len(text or "")) for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{workdir}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{workdir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, workdir))
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left[0] == set(texts) - {103, 104, 105}
    assert len(left[1]) == len(left[0]) - 2 and len(left[1] & {0, 100}) == len(left[1] & {1, 101}) == 1
    assert left[2] == left[1] - {102}
    assert left[3] <= left[2] and len(left[3]) > 0.8 * len(left[2])

    found = token_files.read_token_files(corpus_pipeline.run(spark, workdir)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in docs.select("doc_id").collect())
