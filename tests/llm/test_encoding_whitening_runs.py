"""Byte-pair encoding, whitening and periodic runs against plain versions."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from climetric.llm import byte_pairs, periodic_runs, whitening

DOCUMENTS = "doc_id long, text string, ids string, runs int"


@pytest.fixture(scope="module")
def ranks_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _made_up_texts() -> list[str | None]:
    draw = random.Random(1)
    parts = ["the", "in", "ing", " ", "  ", "\n", "'s", "'", ".", "é", "ß", "中", "я", "1", "23", " ", "　", "🙂"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(300)]
    return texts + [None, "", " ", "a" * 3000, "=" * 777, "漢字かな交じり文" * 40, "<|endoftext|> x", "x" * 39 + "y" * 3,
                    "".join(draw.choices("etaoinshr", k=900)), " word" * 50_000, "same", "same"]


def test_ids_equal_the_plain_tokenizer_and_decode_to_the_text(spark, ranks_file):
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = _made_up_texts()
    documents = spark.createDataFrame([(i, x, "taken", 1) for i, x in enumerate(texts)], DOCUMENTS)
    result = byte_pairs.decode_texts(byte_pairs.encode_texts(documents, ranks_file), ranks_file).collect()
    assert len(result) == len(texts)
    for row in result:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    empty = byte_pairs.encode_texts(documents.limit(0), ranks_file)
    assert byte_pairs.decode_texts(empty, ranks_file).collect() == []


def _plain_whitening(rows):
    x = np.floor(64 * np.array(rows, np.float32).astype(float)) + 1_000_000
    away = x - x.mean(0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    return x, away, values[::-1], vectors[:, ::-1]


def test_whitening_equals_a_plain_decomposition(spark):
    draw = np.random.default_rng(4)
    rows = (draw.normal(size=(600, 40)) * np.linspace(3, 0.1, 40)).astype(np.float32).tolist()
    rows += [rows[0]] * 20
    odd = [None, [None] + rows[0][1:], [float("nan")] + rows[0][1:], [float("inf")] + rows[0][1:]]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>")
    found = whitening.whiten(table, 12).collect()
    x, away, values, vectors = _plain_whitening(rows)
    assert len(found) == len(rows) * 12
    whitened = np.zeros((len(rows), 12))
    whole = x.astype(np.int64)
    deviations = ((len(rows) * whole - whole.sum(0)) ** 2).sum(1)
    for r in found:
        whitened[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (len(rows), deviations[r.vec_id])
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
        assert r.identity_error < 1e-10
    plain = away @ vectors[:, :12] / np.sqrt(values[:12])
    assert np.allclose(np.abs(whitened), np.abs(plain), atol=1e-7)
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(12), atol=1e-10)


def test_whitening_of_few_or_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    # Two distinct vectors vary in one direction only, equal ones in none.
    two = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (None, [2.0, 2.0, 5.0])], schema)).collect()
    assert sorted((str(r.vec_id), r.component, round(abs(r.whitened), 9)) for r in two) == [("1", 1, 1.0), ("None", 1, 1.0)]
    assert whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0])], schema)).collect() == []


@pytest.mark.parametrize("kind", ["decay", "ties", "low rank"])
def test_components_of_a_large_operator(kind):
    draw = np.random.default_rng(2)
    basis = np.linalg.qr(draw.normal(size=(150, 150)))[0]
    values = {"decay": 100 * 0.95 ** np.arange(150), "ties": np.repeat(np.arange(30.0, 0, -1), 5),
              "low rank": np.where(np.arange(150) < 7, 5.0, 0.0)}[kind]
    operator = (basis * values) @ basis.T
    found, vectors = whitening.leading_components(lambda x: operator @ x, 150, 20)
    assert np.allclose(found, values[:20], atol=1e-11 * values[0])
    assert np.abs(operator @ vectors - vectors * found).max() < 1e-12 * values[0]


def _plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q) and not any(
                    words[i:j + q - p] == words[i + p:j + q] for p in range(1, q)):
                found.append((i, j + q - i, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods(spark):
    draw = random.Random(2)
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "a b\ta\nb  a b a b a"]
    for _ in range(400):
        words = []
        while len(words) < draw.randint(0, 60):
            part = [draw.choice("abé") for _ in range(draw.randint(1, 7))]
            words += (part * draw.randint(1, 7))[:draw.randint(1, 40)]
        texts.append(" ".join(words))
    texts += [" ".join("abc"[i % 3] for i in range(100_000)), texts[-1]]
    documents = spark.createDataFrame([(i, x, "taken", 1) for i, x in enumerate(texts)], DOCUMENTS)
    result = periodic_runs.collapse_runs(documents).collect()
    assert len(result) == len(texts)
    for row in result:
        words = (texts[row.doc_id] or "").split()
        runs = [tuple(r) for r in row.runs]
        assert runs == ([(0, 100_000, 3)] if len(words) == 100_000 else _plain_runs(words))
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert (row.n_words, row.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
