"""Named jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import bpe, decontaminate, exact_dedup, html_text, language_id, licenses, near_dedup, search, toxicity, url_filter
from cardsentry.sources.tables import read_table

# The notices whose exact wording is reported on its own.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License notices of every document: how many stand word for word and where, and the labels with and without fuzzy ones."""
    found = licenses.license_notices(read_table(spark, tables, "documents"))
    exact = F.filter("notices", lambda n: n["phrase"].isin(*BASE_PHRASES) & (n["edits"] == 0))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    places = F.transform(exact, lambda n: n["first_word"])
    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"), "notices",
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another one's text, and which one of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables, "documents"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, tables, "pages"))


def benchmark_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that hold benchmark items, with these items and the largest share of one that was found."""
    marked = decontaminate.with_benchmark_items(read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "benchmark"))
    return marked.where(F.size("benchmark_items") > 0).select("doc_id", "benchmark_items", "benchmark_coverage")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each that stays."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"))


def filter_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page is blocked or allowed, by rule or by the reputation of its host."""
    return url_filter.filter_urls(read_table(spark, tables, "pages"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that aren't held out."""
    documents = read_table(spark, tables, "documents")
    model = toxicity.learn_toxicity(documents, read_table(spark, tables, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the bytes decoded from them, a row a document."""
    decoded = bpe.round_trip(documents, ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again; the rank file is by default the multilingual one in ``TOKENIZER_DIR``."""
    ranks = bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return token_digests(read_table(spark, tables, "documents"), ranks)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from those with a known one that aren't held out."""
    documents = read_table(spark, tables, "documents")
    found = language_id.identify_languages(documents, language_id.learn_languages(documents))
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
