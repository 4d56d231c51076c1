"""The corpus operators against plain versions, on small rows made up for the tests."""

import base64
import gzip
import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from climetric.llm import (corpus_lookup, decontamination, fingerprints, language_id, language_model, mixing,
                           near_duplicates, repeated_passages, token_files, url_rules, warc)
from climetric.llm.word_arrays import words_of

LONG = " ".join(f"w{i}" for i in range(60))
ROWS = [(1, None), (2, ""), (3, LONG), (4, f"x  {LONG} \ny"), (5, LONG[120:]), (None, LONG), (4, LONG + " z"),
        (7, " a b "), (8, "q " * 50), (9, "q " * 14), (None, LONG), (4, "a b"), (10, "a b a b c")]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(params=[(4_000_000, 1_000_000), (200, 30)])
def blocks(request, monkeypatch):
    monkeypatch.setattr(corpus_lookup, "BLOCK_BYTES", request.param[0])
    monkeypatch.setattr(corpus_lookup, "SHARE_HASHES", request.param[1])


@pytest.fixture()
def documents(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("block", F.lit("own"))


def order(row):
    return [(x is None, x if x is not None else 0) for x in row]


def test_blocks_hold_like_amounts_of_text_however_ids_lie(spark, monkeypatch):
    monkeypatch.setattr(corpus_lookup, "BLOCK_BYTES", 5_000)
    rng = random.Random(5)
    ids = [10**12 * shard + n for shard in range(20) for n in range(150)] + [-7, 3, 3, None]
    rows = [(i, rng.choice([None, "", "x" * rng.randrange(400), "y" * 300])) for i in ids]
    rows[700] = (rows[700][0], "z" * 30_000)
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    blocks, size = corpus_lookup.blocks_by_id(table, "doc_id", "text")
    assert size == sum(len(t or "") for _, t in rows)
    found = sorted(blocks.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert len(found) == len(rows) and [r.block for r in found] == sorted(r.block for r in found)
    held = Counter()
    for r in found:
        held[r.block] += len(r.text or "")
    assert max(held) <= 2 * size / 5_000
    assert sorted(held.values())[-2] <= 2 * 5_000
    assert len({r.block for r in found if r.doc_id == 3}) == 1


def test_repeated_passages(documents, blocks):
    late, starts = 1 << 62, {}
    for doc_id, text in ROWS:
        words = split(text)
        for i in range(len(words) - 12):
            key = tuple(words[i:i + 13])
            starts[key] = min(starts.get(key, late), late if doc_id is None else doc_id)
    expected = []
    for doc_id, text in ROWS:
        words = split(text)
        gone = set()
        for i in range(len(words) - 12):
            if starts[tuple(words[i:i + 13])] < (late if doc_id is None else doc_id):
                gone |= set(range(i, i + 13))
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = repeated_passages.remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", "kept")
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected, key=order)


@pytest.mark.parametrize("length", [1, 2, 3])
def test_language_model(documents, blocks, length):
    texts = [split(x) for _, x in ROWS]
    grams = lambda words, n: Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    total = {n: sum((grams(x, n) for x in texts), Counter()) for n in range(1, length + 1)}
    size, expected = sum(map(len, texts)), []
    for (doc_id, _), words in zip(ROWS, texts):
        own, score = {n: grams(words, n) for n in total}, 0.0
        for i in range(len(words)):
            for n in range(min(length, i + 1), 0, -1):
                key, weight = tuple(words[i - n + 1:i + 1]), 0.4 ** (length - n)
                seen = total[n][key] - own[n][key]
                if n == 1:
                    score += math.log10(weight * max(seen, 0.5) / max(size - len(words), 1))
                elif seen > 0:
                    score += math.log10(weight * seen / (total[n - 1][key[:-1]] - own[n - 1][key[:-1]]))
                    break
        expected.append((doc_id, len(words), round(score, 4) + 0.0))
    found = language_model.score_documents(documents, length).collect()
    assert sorted(((r.doc_id, r.n_words, round(r.log_score, 4) + 0.0) for r in found), key=order) == \
        sorted(expected, key=order)


def test_language_model_sees_contexts_of_two_words(spark):
    rows = [(1, "a b c"), (2, "a b x"), (3, "y b c")]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    # Others hold both pairs of the first text, but not its three words in a row.
    assert found.where("doc_id = 1").first().backed_off == 1


def test_near_duplicates(spark, documents):
    near = LONG.replace("w59", "other")
    rows = documents.select("doc_id", "text").union(spark.createDataFrame([(0, near)], "doc_id long, text string"))
    found = {(r.doc_id, r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert {(0, 0, 6), (3, 0, 6), (4, 0, 6), (None, 0, 6)} <= found
    assert {(1, 1, 1), (2, 2, 1), (10, 10, 1)} <= found
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert near_duplicates.drop_near_duplicates(documents.limit(0)).count() == 0


def test_near_duplicates_in_a_crowd_equal_brute_force(spark):
    # Made-up texts that share most of their words, each with a copy in which one word differs.
    common, texts = [f"c{i}" for i in range(80)], []
    for i in range(60):
        own = common + [f"t{i}-{j}" for j in range(10 + i % 9)]
        texts += [own, own[:i] + ["edit"] + own[i + 1:]]
    sets = [{tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in texts]
    expected = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
                expected = [new if x == old else x for x in expected]
    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame).collect()}
    assert [found[i] for i in range(len(texts))] == expected and len(set(expected)) > 20


def test_near_duplicates_in_a_large_crowd(spark):
    # Made-up texts: a passage that all share, words of each pair, and one word that tells the two apart.
    common, rows = [f"c{i}" for i in range(84)], []
    for i in range(2000):
        own = common + [f"p{i}-{j}" for j in range(9)]
        rows += [(2 * i + k, " ".join([f"x{i}-{k}-{j}" for j in range(6)] + own)) for k in (0, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(frame)
    assert found.where("class_size != 2 or class_id != doc_id - doc_id % 2").count() == 0


def test_near_duplicates_of_which_one_repeats_a_line(spark):
    # Made-up texts, each with a copy that ends in a hundred repeats of its last line.
    texts = [[f"t{i}-{j}" for j in range(300)] for i in range(20)]
    rows = [(2 * i + k, " ".join(x + x[-10:] * 100 * k)) for i, x in enumerate(texts) for k in (0, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(frame)
    assert found.where("class_size != 2 or class_id != doc_id - doc_id % 2").count() == 0


def test_benchmark_leaks_with_edits(spark):
    item = [f"b{i}" for i in range(40)]
    edited = item[:10] + ["new"] + item[11:20] + item[21:]
    far = [x if i % 2 else "no" for i, x in enumerate(item)]
    rows = [(1, " ".join(["a"] * 5 + item)), (2, " ".join(["c"] * 9 + edited + ["d"])), (3, " ".join(far)),
            (4, None), (5, "b0 b1"), (None, " ".join(item))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "b0 b1")], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.benchmark_leaks(documents, benchmark).drop("text_hash").collect()
    assert sorted(map(tuple, found), key=order) == [(1, 7, 5, 40, 0), (2, 7, 9, 39, 2), (None, 7, 0, 40, 0)]
    assert {r.doc_id for r in decontamination.drop_contaminated(documents, benchmark).collect()} == {3, 4, 5}


@pytest.mark.parametrize("kinds", ["insert delete replace", "delete"])
@pytest.mark.parametrize("length", [8, 20, 59, 205, 460])
def test_benchmark_leaks_at_the_limit_of_edits(length, kinds):
    # Made-up items, each leaked once with as many edits as a leak may have.
    draws, items, texts = random.Random(length), [], []
    for i in range(30):
        items.append([f"i{i}-{j}" for j in range(length)])
        leak = list(items[-1])
        for place in sorted(draws.sample(range(length), int(0.15 * length)), reverse=True):
            kind = draws.choice(kinds.split())
            leak[place:place + (kind != "insert")] = [] if kind == "delete" else ["new"]
        texts.append(["before"] * 9 + leak + ["after"] * 9)
    index = decontamination.BenchmarkIndex(list(range(30)), [" ".join(x) for x in items])
    found = index.search(words_of(pa.array([" ".join(x) for x in texts])))
    assert [x[:2] for x in found] == [(i, i) for i in range(30)]
    assert all(x[4] <= int(0.15 * length) for x in found)


def test_benchmark_leak_at_the_end_of_the_last_text():
    item = [f"b{i}" for i in range(12)]
    index = decontamination.BenchmarkIndex([7], [" ".join(item)])
    leak = " ".join(["a"] * 5 + item[:7] + item[8:])
    assert index.search(words_of(pa.array([leak, leak]))) == [(0, 0, 5, 11, 1), (1, 0, 5, 11, 1)]
    short = [f"s{i}" for i in range(8)]
    index = decontamination.BenchmarkIndex([7], [" ".join(short)])
    assert index.search(words_of(pa.array([" ".join(short[1:])]))) == [(0, 0, 0, 7, 1)]


def test_short_benchmark_items_match_word_for_word():
    index = decontamination.BenchmarkIndex([1, 2, 3, 4], ["what is it", "a b", "one two three four five six seven", None])
    texts = ["x what is it y a b", "what is that", "one two three four five six seven", "one two three four five six"]
    assert [x[:2] for x in index.search(words_of(pa.array(texts)))] == [(0, 0), (2, 2)]


def test_archives(spark):
    rows = [(1, "http://a/", "x"), (5, None, "x"), (3, "http://c/", "x"), (5, None, "x"), (None, "u", None),
            (9, "v", ""), (10, "w", "é" * 1_500_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(pages, "2024-01-01T00:00:00Z")).cache()
    sha = lambda x: base64.b32encode(hashlib.sha1(x.encode()).digest()).decode()
    expected = [(5, 1, sha("x"), "response", None), *[(i, 1, sha("x"), "revisit", 5) for i in (1, 3, 5)],
                (9, 0, sha(""), "response", None), (None, 0, sha(""), "revisit", 9),
                (10, 3_000_000, sha("é" * 1_500_000), "response", None)]
    assert sorted(map(tuple, warc.archived_payloads(chunks).collect()), key=order) == sorted(expected, key=order)
    large = chunks.where("page_id = 10").orderBy("chunk").collect()
    assert len(large) == 3 and b"".join(r.data for r in large).decode() == "é" * 1_500_000


def test_archives_are_plain_gzip_and_other_archives_are_read(spark, workdir):
    pages = spark.createDataFrame([(1, "http://a/", "one\n\ntwo"), (2, "http://b/", "é")],
                                  "page_id long, url string, html string")
    for row in warc.write_archives(pages, "2024-01-01T00:00:00Z").collect():
        with gzip.open(row.path.removeprefix("file:")) as stream:
            text = stream.read()
        assert text.count(b"WARC/1.1\r\n") == row.records and text.endswith(b"\r\n\r\n")
    # A made-up archive as other tools write them, with records that hold no HTTP message.
    records = [("warcinfo", "application/warc-fields", b"software: none\r\n\r\nmore: text\r\n"),
               ("resource", "text/plain", b"first\n\nsecond"), ("metadata", None, b""),
               ("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody\r\n\r\nend")]
    path = os.path.join(workdir, "made-up.warc.gz")
    with open(path, "wb") as file:
        for number, (kind, content, data) in enumerate(records):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{number}>\r\nWARC-Target-URI: http://x/\r\n y\r\n"
            head += f"Content-Type: {content}\r\n" if content else ""
            file.write(gzip.compress(f"{head}Content-Length: {len(data)}\r\n\r\n".encode() + data + b"\r\n\r\n"))
    found = warc.read_archives(spark.createDataFrame([(path,)], "path string")).orderBy("record_id").collect()
    assert [(r.record_type, bytes(r.data)) for r in found] == [
        *((kind, data) for kind, _, data in records[:3]), ("response", b"body\r\n\r\nend")]
    assert {r.url for r in found} == {"http://x/ y"}


def test_url_rules(spark):
    rules = (url_rules.UrlRule("allow", "org"), url_rules.UrlRule("block", "e.org", "/es/"))
    rows = [(1, "http://A.E.org/es/1?x"), (2, "https://e.org/en#/es/"), (3, "http://notorg/es/"), (4, None),
            (5, "no address"), (6, "http://e.org")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit(0))
    none = spark.createDataFrame([], "tokens array<string>, token string, confidence double, support double")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, none).collect()}
    assert found == {1: ("a.e.org", "/es/1", "e.org/es/", "block"), 2: ("e.org", "/en", "org/", "allow"),
                     3: ("notorg", "/es/", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                     6: ("e.org", "", None, "allow")}


def test_mined_url_rules(spark):
    urls = [(i, f"http://{'pills' if i % 4 == 0 else 'news'}.com/{'buy' if i % 2 else 'read'}/{i}") for i in range(200)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    labels = pages.select("page_id", (F.col("page_id") % 4 == 0).alias("bad"))
    mined = url_rules.mine_rules(pages, labels)
    found = url_rules.judge_urls(pages, (), mined)
    assert found.where((F.col("verdict") == "block") != (F.col("page_id") % 4 == 0)).count() == 0
    assert url_rules.mine_rules(pages, labels.limit(0)).count() == 0


def test_mined_url_rules_equal_a_count_of_all_combinations(spark):
    # Made-up URLs of six tokens that come and go; two of them always come together.
    draw, rows = random.Random(8), []
    for i in range(600):
        held = [x for x in ("pills", "cheap", "news", "shop", "blog") if draw.random() < 0.4]
        held += ["xx", "yy"] if draw.random() < 0.3 else []
        bad = draw.random() < (0.9 if {"pills", "shop"} <= set(held) else 0.8 if "xx" in held else 0.2)
        rows.append((i, "http://site.com/" + "/".join(held), bad))
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    sets = [(set(re.findall("[a-z]+", url.split("//")[1])), bad) for _, url, bad in rows]
    base, rules = sum(bad for _, bad in sets) / len(sets), {}
    tokens = sorted(set().union(*(x for x, _ in sets)) - {"site", "com", "yy"})
    for size in range(1, len(tokens) + 1):
        for combination in itertools.combinations(tokens, size):
            own = [bad for held, bad in sets if held.issuperset(combination)]
            if sum(own) >= 10 and sum(own) / len(own) > 0.5 and (
                    sum(own) / len(own) - base >= 4 * math.sqrt(base * (1 - base) / len(own))):
                rules[combination] = sum(own) / len(own)
    kept = {c: x for c, x in rules.items() if not any(set(o) < set(c) and y >= x for o, y in rules.items())}
    expected = {tuple(sorted([*c, *(["yy"] if "xx" in c else [])])): round(x, 9) for c, x in kept.items()}
    found = url_rules.mine_rules(pages.select("page_id", "url"), pages.select("page_id", "bad")).collect()
    assert {tuple(r.tokens): round(r.confidence, 9) for r in found} == expected and len(expected) > 2


def test_long_urls_of_one_shape_are_mined_soon(spark):
    # Made-up URLs of thirty tokens each: apart they would make a billion combinations.
    shapes = ["/".join(f"{k}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(30)) for k in ("good", "bad")]
    pages = spark.createDataFrame([(i, f"http://s.com/{shapes[i % 2]}/{i}", i % 2 == 1) for i in range(80)],
                                  "page_id long, url string, bad boolean")
    found = url_rules.mine_rules(pages.select("page_id", "url"), pages.select("page_id", "bad")).collect()
    assert [(len(r.tokens), r.confidence, r.support) for r in found] == [(30, 1.0, 0.5)]


def test_languages(spark):
    rows = [("the cat and the dog were here with that", "en"), ("der hund und die katze waren nicht hier", "de"),
            ("кошка и собака были здесь вместе", "ru"), (None, "en"), ("x", None)] * 20
    model = language_id.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(1, None), (2, "12 !"), (3, "собака"), (4, "the dog and the cat " * 9 + "die katze und der hund " * 4)]
    frame = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("own"))
    found = {r.doc_id: r for r in language_id.label_languages(frame, model, ("doc_id", "score")).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "ru", "en"]
    assert [x.lang for x in found[4].spans] == ["en", "de"] and 0.5 < found[4].score < 1


def test_mix_keeps_targets_and_repeats(spark):
    rows = [(i, "w " * (5 + i % 40), "abc"[i % 3] if i % 10 else None) for i in range(3000)] + [(1, "a b", "a")] * 3
    documents = spark.createDataFrame(rows + [(5, None, "a")], "doc_id long, text string, source string")
    copies = mixing.copy_numbers(documents)
    taken = mixing.taken_words(copies)
    assert taken.count() == len(rows) + 1 and taken.where("taken > 3 * size").count() == 0
    for r in copies.groupBy("source").agg(F.first("target").alias("target"),
                                          F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert abs(r.taken - r.target) < 0.02 * r.target
    again = mixing.taken_words(mixing.copy_numbers(documents.repartition(5)))
    assert taken.exceptAll(again).count() == 0
    assert mixing.mix(documents).count() == copies.agg(F.sum("copies")).first()[0]


def test_token_files(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    found = token_files.read_token_files(token_files.write_token_files(documents, path, 2)).orderBy("start").collect()
    ids = lambda x: b"".join(i.to_bytes(4, "little") for i in [*plain.encode(x or "", add_special_tokens=False).ids, 2])
    assert sorted(((r.doc_id, zlib.crc32(r.ids)) for r in found), key=order) == \
        sorted(((i, zlib.crc32(ids(x))) for i, x in ROWS), key=order)
    known = [r.doc_id for r in found if r.doc_id is not None]
    assert known == sorted(known)
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]


def test_added_tokens_in_texts_keep_their_ids():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, end = tokenizers.Tokenizer.from_file(path), "<|endoftext|>"
    # Made-up texts that hold the tokenizer's end mark, or only parts of it.
    texts = ["a b, c", f"a {end} b", None, f"x{end}{end}y\n{end}\nz", "", end, "a <|endof text|> b", f"é {end}",
             "<|endof", "text|>", "a b, c"]
    ids, sizes = token_files.PieceEncoder(path)(pa.array(texts))
    expected = [plain.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert sizes.tolist() == [len(x) for x in expected] and ids.tolist() == sum(expected, [])


def test_fingerprints_add_up(spark):
    rows = [("a b c\nd e\n", "d e\na b c"), (None, ""), (LONG, LONG + " more"), ("a b", "c d")]
    frame = spark.createDataFrame(rows, "one string, two string")
    found = fingerprints.add_fingerprints(frame, {"one": "f", "two": "g"}, {"alike": ("one", "two")}).collect()
    assert [r.f == r.g for r in found] == [True, True, False, False]
    assert found[0].alike == found[1].alike == 1 and found[2].alike > 0.9 and found[3].alike < 0.5
    often = fingerprints.to_text(fingerprints.vectors(pa.array(["a " * 40_000, "a " * 20_000])))
    assert abs(fingerprints.likeness(often[:1], often[1:])[0] - 0.8) < 0.01
    parts = fingerprints.to_text(fingerprints.vectors(pa.array(["a b c", "d e"])))
    assert fingerprints.combined(*parts) == found[0].f
    assert fingerprints.combined(found[0].f, parts[1], -1) == parts[0]
