"""Full-text search for a set of queries: the best documents of each, ranked by BM25 in whole numbers.

Terms are runs of letters and digits, every character beyond ASCII included;
only A-Z is lower-cased. A first pass counts documents, terms and how many
documents hold each query term. In the second, every task ranks its own
documents term by term: the rarest term of a query comes first and creates a
score for each document that holds it. Once the terms still to come can't lift
a new document into the best ones, they only add to scores that exist. The
best of all tasks are then merged, so no posting list is ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.arrays import Words, hash_words, text_slices
from cardsentry.llm.tables import Workspace

BETWEEN_TERMS = bytes(b for b in range(128) if not chr(b).isalnum())
# Query terms that are searched at once; more are searched in further blocks of queries.
BLOCK_TERMS = 1_000_000
# Keys of the corpus totals in the table of document frequencies.
DOCUMENTS, TERMS = -1, -2

_FOUND = "item_id long, doc_id long, score long"


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"]):
            words = hash_words(data, offsets, BETWEEN_TERMS)
            items = np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(words.bounds))
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(items)), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])


class _Postings(NamedTuple):
    """Which documents hold which term how often, ordered by term and document."""

    term: np.ndarray
    document: np.ndarray
    times: np.ndarray


def _postings(terms: np.ndarray, words: Words) -> _Postings:
    n = len(words.bounds) - 1
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    hit = terms[at] == words.hashes
    documents = np.repeat(np.arange(n), np.diff(words.bounds))
    pairs, times = np.unique(at[hit] * n + documents[hit], return_counts=True)
    return _Postings(pairs // n, pairs % n, times)


def _count(terms: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                words = hash_words(data, offsets, BETWEEN_TERMS)
                holders += np.bincount(_postings(terms, words).term, minlength=len(terms))
                documents += np.count_nonzero(np.diff(words.bounds))
                total += len(words.hashes)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([[DOCUMENTS, TERMS], held])), pa.array(np.concatenate([[documents, total], holders[held]]))], ["term", "n"]
        )

    return count


class _Query(NamedTuple):
    item_id: int | None
    terms: np.ndarray  # rarest first


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def term_at_a_time(terms: np.ndarray, postings: dict[int, tuple[np.ndarray, np.ndarray]], n: int, k: int, least: int) -> np.ndarray:
    """Scores of ``n`` documents for one query; those that can't be among the best ``k`` may lack some.

    ``postings`` gives, for a term, documents and what it adds to their
    scores. ``least`` is a score that ``k`` documents elsewhere reach.
    """
    lists = [postings[t] for t in terms if t in postings]
    bounds = [int(gains.max()) for _, gains in lists]
    to_come, seen = sum(bounds), 0
    scores = np.zeros(n, dtype=np.int64)
    open_to_new = to_come >= least
    if not open_to_new:
        return scores
    for (documents, gains), bound in zip(lists, bounds, strict=True):
        if not open_to_new:
            known = scores[documents] > 0
            documents, gains = documents[known], gains[known]
        scores[documents] += gains
        to_come, seen = to_come - bound, seen + bound
        if open_to_new and n >= k and to_come < seen:
            least = max(least, int(np.partition(scores, n - k)[n - k]))
        open_to_new = open_to_new and to_come >= least
    return scores


def _rank(terms: np.ndarray, weights: np.ndarray, queries: list[_Query], documents: int, total: int, k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(queries)
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in text_slices(batch["text"]):
                words = hash_words(data, offsets, BETWEEN_TERMS)
                own, n = ids[first : first + len(offsets) - 1], len(offsets) - 1
                term, document, times = _postings(terms, words)
                # k1 is 0.8 and b is 0.9, both in hundredths where they meet the length.
                length = 10 + 90 * np.diff(words.bounds) * documents // max(total, 1)
                gains = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[document]))
                starts = np.flatnonzero(np.diff(term, prepend=-1))
                ends = np.append(starts[1:], len(term))[: len(starts)]
                postings = {int(term[a]): (document[a:b], gains[a:b]) for a, b in zip(starts, ends, strict=True)}
                for i, query in enumerate(queries):
                    best, held = found[i]
                    least = int(best[-1]) if len(best) == k else 1
                    scores = term_at_a_time(query.terms, postings, n, k, least)
                    good = np.flatnonzero(scores >= least)
                    if len(good):
                        found[i] = _best(np.concatenate([best, scores[good]]), np.concatenate([held, own[good]]), k)
        items = pa.array([q.item_id for q, (s, _) in zip(queries, found, strict=True) for _ in s], pa.int64())
        scores, held = (np.concatenate([none, *(f[c] for f in found)]) for c in (0, 1))
        yield pa.RecordBatch.from_arrays([items, pa.array(held), pa.array(scores)], ["item_id", "doc_id", "score"])

    return rank


def _search_block(documents: DataFrame, block: DataFrame, k: int) -> DataFrame:
    wanted = block.toPandas()  # about BLOCK_TERMS rows
    terms, at = np.unique(wanted["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    counts = documents.select("text").mapInArrow(_count(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(counts["term"].tolist(), counts["n"].tolist(), strict=True))
    n, total = counts.get(DOCUMENTS, 0), counts.get(TERMS, 0)
    holders = np.array([counts.get(t, 0) for t in range(len(terms))])
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for h in holders.tolist()], dtype=np.int64)
    queries = []
    for item, rows in wanted.groupby("item_id", dropna=False).indices.items():
        own = at[rows]
        queries.append(_Query(None if item != item else int(item), own[np.lexsort((own, holders[own]))]))
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_rank(terms, weights, queries, n, total, k), _FOUND)


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank (from 1), doc_id, score.

    ``queries`` has item_id and text; rows of one item_id make one query, and
    a repeated term counts once. Equal scores are ordered by doc_id. A query
    that shares no term with a document gives no row, and neither does one
    without terms. Documents without a doc_id count in the statistics, but
    aren't returned; a repeated row is ranked as often as it stands there.
    Null texts have no terms. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "search")
    items = queries.select(F.col("item_id").cast("long").alias("item_id"), "text")
    terms = work.keep(items.mapInArrow(_query_terms, "item_id long, term long").distinct())
    n = terms.count()
    blocks = -(-n // BLOCK_TERMS)
    found = [_search_block(documents, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    nothing = documents.sparkSession.createDataFrame([], _FOUND)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found, nothing).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
