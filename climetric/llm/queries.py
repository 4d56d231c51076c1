"""Jobs over stored tables of documents, pages, labels and benchmark items.

Each takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.llm import (byte_pairs, decontamination, language_id, language_model, mixing, near_duplicates,
                           repeated_passages, token_files, url_rules, warc, whitening)
from climetric.sources.tables import read_table

#: Hosts and paths that are allowed or blocked whatever was mined.
KEPT_RULES = (
    url_rules.UrlRule("allow", "org"),
    url_rules.UrlRule("block", "example.org", "/es/"),
    url_rules.UrlRule("block", "example.org", "/en/1"),
    url_rules.UrlRule("allow", "com", "/fr/"),
    url_rules.UrlRule("block", "com", "/de/"),
)
#: Capture time written to archive records.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"
#: Tokenizer file within the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
#: Vocabulary of ranks within the same folder.
RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the passage and its edits."""
    return decontamination.benchmark_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_hash")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back: payload size, digest and record type."""
    files = warc.write_archives(read_table(spark, data_dir, "pages"), ARCHIVE_DATE)
    return warc.archived_payloads(warc.read_archives(files))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("text_hash")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents hold."""
    return repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's URL judged by kept rules and by rules mined from labels.

    A page is labelled by the document of the same number; it is bad when its quality is 0
    or it is toxic.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_rules.judge_urls(pages.select("page_id", "url"), KEPT_RULES,
                                url_rules.mine_rules(pages, labels)).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's score under an n-gram model of all others."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_id.train_language_model(documents.where("not held_out"))
    return language_id.label_languages(documents, model, ("doc_id", "held_out")).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.taken_words(mixing.copy_numbers(read_table(spark, data_dir, "documents")))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as token files and read back: place, number and checksum of their ids."""
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(), END_ID)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_and_decoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents turned into ids by a merge table and back: number and digests of both."""
    ranks = tokenizer_file(RANKS)
    encoded = byte_pairs.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return byte_pairs.decode_texts(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of all embeddings, with unit variance and uncorrelated."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
