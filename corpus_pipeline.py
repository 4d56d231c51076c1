"""A training corpus from raw documents, in stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes what a
stage keeps as Parquet and gives the stored table to the next. All stages but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.llm import decontamination, language_id, mixing, near_duplicates, queries, token_files
from climetric.session import materialize
from climetric.sources.tables import read_table


#: Languages to keep (None: every language that labels teach), and how surely a text must be
#: in one: the share of its letters, or for a text in one language how far it leads the others.
LANGUAGES: tuple[str, ...] | None = None
LEAST_SCORE = 0.6


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are not clearly in one of the languages to keep.

    These are texts without a letter, texts that mix languages in equal parts, and scraps too
    short to tell. Without any labelled document, every text with a letter stays.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = language_id.label_languages(
        docs.select(F.struct("*").alias("document"), "text"), model, ("document",))
    wanted = F.col("lang_pred").isin(*(LANGUAGES or model.languages))
    return labelled.where(wanted & (F.col("score") >= LEAST_SCORE)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as their source's target weight asks for."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files; one row per file."""
    return token_files.write_token_files(docs, queries.tokenizer_file(), queries.END_ID)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the list of token files."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
