"""From raw documents to counted tokens: the stages that prepare a training corpus.

Each stage takes (spark, documents, tables folder) and returns the documents
that it keeps, with their columns; the last returns token counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import bpe, decontaminate, exact_dedup, language_id, near_dedup
from cardsentry.llm.jobs import token_digests
from cardsentry.llm.tables import Workspace
from cardsentry.sources.tables import read_table


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``dropped``; rows without one stay."""
    return documents.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)


def keep_known_languages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the corpus teaches; texts in none, or without a letter, go."""
    return language_id.accepted_documents(documents, language_id.learn_languages(documents))


def drop_exact_copies(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """The first document of each distinct text."""
    return _without(documents, exact_dedup.exact_duplicates(documents).where("NOT kept"))


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(documents, near_dedup.near_duplicates(documents).where("NOT kept"))


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    marked = decontaminate.with_benchmark_items(documents, read_table(spark, tables, "benchmark"))
    return marked.where(F.size("benchmark_items") == 0).select(*documents.columns)


def tokenize(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return token_digests(documents, ranks)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    work = Workspace(spark, "corpus_pipeline")
    documents = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        documents = work.keep(stage(spark, documents, tables))
    return documents
