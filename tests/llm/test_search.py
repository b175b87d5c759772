"""Ranked search against a word-by-word version."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm import search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, queries, k):
    """(item, rank, doc_id, score) from ``documents`` and ``queries``, lists of id and text."""
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item in dict.fromkeys(i for i, _ in queries):
        wanted = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for i, text in queries if i == item for t in terms(text)}
        scores = []
        for doc_id, c in counts:
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * n // total))) for t, w in wanted.items() if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def found(rows):
    return sorted(map(tuple, rows.collect()), key=str)


def pairs(table, key):
    return [(r[key], r["text"]) for r in table.collect()]


@pytest.mark.parametrize("k, block_terms", [(10, search.BLOCK_TERMS), (3, 200), (5000, 2000)])
def test_best_documents_equal_a_word_by_word_search(spark, sf001, monkeypatch, k, block_terms):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    documents, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    assert found(search.search(documents.repartition(5), items, k)) == brute_force(pairs(documents, "doc_id"), pairs(items, "item_id"), k)


def test_search_of_odd_rows(spark):
    texts = [(1, "Blue sky"), (2, "blue SKY"), (2, "blue sky"), (None, "blue sky"), (3, None), (4, ""), (5, "?! \u00e9t\u00e9"), (6, "word " * 60_000 + "sky"), (7, "\u00c9t\u00e9 2")]
    queries = [(1, "sky sky, BLUE"), (2, None), (3, "..."), (None, "\u00e9t\u00e9"), (4, "2"), (4, "word"), (5, "absent")]
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("term", "score", "rank", "item_id", "n")})
    items = spark.createDataFrame(queries, "item_id long, text string").withColumns({c: F.lit("x") for c in ("term", "doc_id", "score")})
    assert found(search.search(documents, items, 2)) == brute_force(texts, queries, 2)
    assert search.search(documents.where("false"), items).count() == 0
    assert search.search(documents, items.where("false")).count() == 0


def test_no_new_scores_once_they_cannot_be_among_the_best():
    postings = {0: (np.array([3]), np.array([9])), 1: (np.array([0, 3]), np.array([5, 5])), 2: (np.arange(6), np.array([2, 2, 2, 3, 2, 2]))}
    assert search.term_at_a_time(np.array([0, 1, 2]), postings, 6, 1, 1).tolist() == [0, 0, 0, 17, 0, 0]
    assert search.term_at_a_time(np.array([0, 1, 2]), postings, 6, 2, 1).tolist() == [7, 0, 0, 17, 0, 0]
    assert search.term_at_a_time(np.array([0, 1, 2]), postings, 6, 3, 1).tolist() == [7, 2, 2, 17, 2, 2]
    assert not search.term_at_a_time(np.array([0, 1, 2]), postings, 6, 3, 18).any()
