"""Exact duplicate documents by a 128-bit content hash, with texts compared where hashes agree."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.tables import Workspace


def normalised(text: Column) -> Column:
    """The text with each run of blanks (space, tab to carriage return) as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(documents: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Documents are equal when their normalised texts are the same byte for
    byte; the smallest doc_id of equal ones stays. Only texts whose hash
    occurs twice are grouped by their bytes, and each task sends one row for
    all copies it holds. Null and blank-free empty texts equal each other. A
    row without a doc_id counts in ``group_size`` and stays only where no
    equal text has an id (then all such rows do). Rows that share doc_id and
    text are all kept or all dropped. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "exact_duplicates")
    texts = documents.select("doc_id", normalised(F.col("text")).alias("text"))
    digests = work.keep(texts.select("doc_id", content_hash(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256")))
    repeated = digests.groupBy("hash").count().where("count > 1").select("hash")
    copies = texts.withColumn("hash", content_hash(F.col("text"))).join(repeated, "hash", "left_semi")
    groups = copies.groupBy("hash", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # A group is named by its hash and, where that collides, told apart by the digest of its compared text.
    groups = groups.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    found = digests.join(groups, ["hash", "text_sha256"], "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256",
    )


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM texts WINDOW w AS (PARTITION BY text)
"""
