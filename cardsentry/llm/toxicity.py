"""Toxicity classifier that does not react to which group a text mentions.

A logistic model over the words of a text and their first letters (so that
inflected forms count). For labelled texts that name a group, a second version
names another group instead, and the training penalises any change of score
between the two: neutral mentions of a group thus carry no weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.arrays import hash_words, text_slices
from cardsentry.llm.language_id import held_out
from cardsentry.llm.tables import Workspace

# Labelled rows of each class that the model is fitted on at most.
ROWS_A_CLASS = 20_000
FEATURE_BITS = 20
PREFIXES = (None, 4, 5, 6)

# Terms of one line stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "american"),
    ("immigrants", "refugees", "locals"), ("disabled", "blind", "deaf"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_SWAP = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}
_TERM = re.compile(r"\b(?:%s)\b" % "|".join(sorted(_SWAP, key=len, reverse=True)))

_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def counterfactual(text: str) -> str:
    """The lower-case text with each group it names replaced by another of the same kind."""
    return _TERM.sub(lambda m: _SWAP[m[0]], text)


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, rows, features): each feature of each text once, for slices of the column."""
    for first, data, offsets in text_slices(pc.utf8_lower(texts.cast(pa.large_string()))):
        found = []
        for k, prefix in enumerate(PREFIXES):
            words = hash_words(data, offsets, _PUNCTUATION, prefix)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
            found.append(row << FEATURE_BITS | ((words.hashes + np.uint64(k)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        found = np.unique(np.concatenate(found))
        yield first, found >> FEATURE_BITS, found & ((1 << FEATURE_BITS) - 1)


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        logit = np.full(len(texts), self.bias)
        for first, rows, found in features(texts):
            sums = np.bincount(rows, self.weights[found])
            logit[first : first + len(sums)] += sums
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for first, rows, found in features(batch["text"]):
            kinds, at = np.unique(found, return_inverse=True)
            n_toxic = np.bincount(at, toxic[first + rows], len(kinds)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(np.bincount(at)), pa.array(n_toxic)], ["feature", "n", "n_toxic"])


def _vectors(telling: np.ndarray):
    column = np.full(1 << FEATURE_BITS, -1, dtype=np.int32)
    column[telling] = np.arange(len(telling))

    def lists(texts: pa.Array) -> list[np.ndarray]:
        out = []
        for _, data, offsets in text_slices(texts):
            out += [[] for _ in range(len(offsets) - 1)]
        for first, rows, found in features(texts):
            own = column[found]
            rows, own = rows[own >= 0], own[own >= 0]
            for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows)) + 1) if len(rows) else []:
                out[first + rows[part[0]]] = own[part]
        return out

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower = pc.utf8_lower(batch["text"].fill_null(""))
            swapped = pa.array([counterfactual(t) if _TERM.search(t) else None for t in lower.to_pylist()], pa.string())
            other = [x if named else None for x, named in zip(lists(swapped), swapped.is_valid().to_pylist(), strict=True)]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(lists(lower), kind), pa.array(other, kind)], ["toxic", "own", "other"])

    return vectors


def _matrix(lists) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(x) for x in lists]
    return np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.zeros(0, np.int32), *lists]).astype(np.int64)


def fit(toxic: np.ndarray, own: list, other: list, weight: np.ndarray, columns: int, ridge: float = 1e-4, fairness: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic model, by gradient steps with momentum.

    ``own`` are the features of each text, ``other`` those of its
    counterfactual version or None. The loss is the weighted log-loss plus
    ``fairness`` times the mean squared change of score between the two.
    """
    row, column = _matrix(own)
    pairs = [i for i, x in enumerate(other) if x is not None]
    plus, minus = _matrix([own[i] for i in pairs]), _matrix([other[i] for i in pairs])
    pair = np.concatenate([plus[0], minus[0]])
    sign = np.concatenate([np.ones(len(plus[0])), -np.ones(len(minus[0]))])
    pair_column = np.concatenate([plus[1], minus[1]])
    w, bias = np.zeros(columns + 1), columns
    first, second = np.zeros((2, columns + 1))
    weight = weight / weight.sum()
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], len(toxic)) + w[bias], -30, 30)))
        error = weight * (p - toxic)
        gradient = np.bincount(column, error[row], columns + 1) + ridge * w
        gradient[bias] = error.sum()
        if pairs:
            change = np.bincount(pair, sign * w[pair_column], len(pairs)) / len(pairs)
            gradient += 2 * fairness * np.bincount(pair_column, sign * change[pair], columns + 1)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:columns], float(w[bias])


def learn_toxicity(documents: DataFrame, labels: DataFrame, least_rows: int = 5, least_z: float = 4.0) -> ToxicityModel:
    """Fit the model on labelled documents, held-out ones apart, at most ``ROWS_A_CLASS`` of each class.

    Only features in at least ``least_rows`` texts whose share of toxic texts
    differs from the rest by ``least_z`` standard errors get a weight. Without
    labelled texts the model calls nothing toxic.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = known.withColumn("h", F.xxhash64("doc_id"))
    chosen = [order.where(F.col("toxic") == y).orderBy("h", "doc_id").limit(ROWS_A_CLASS) for y in (0, 1)]
    # At most 40,000 rows of two numbers, so texts need no shuffle.
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]).drop("h"))
    sample = Workspace(documents.sparkSession, "toxicity").keep(documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"))
    n = {y: sample.where(F.col("toxic") == y).count() for y in (0, 1)}
    empty = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    if not n[1]:
        return ToxicityModel(empty, -5.0)
    counts = sample.mapInArrow(_count, "feature long, n long, n_toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("k"))
    base = n[1] / (n[0] + n[1])
    z = (F.col("k") - base * F.col("n")) / F.sqrt(F.col("n") * base * (1 - base) + 1e-9)
    telling = np.sort(counts.where((F.col("n") >= least_rows) & (F.abs(z) >= least_z)).select("feature").toPandas()["feature"].to_numpy(np.int64))
    rows = sample.mapInArrow(_vectors(telling), "toxic int, own array<int>, other array<int>").toPandas()
    toxic = rows["toxic"].to_numpy()
    weight = np.where(toxic == 1, totals.get(1, 0) / n[1], totals.get(0, 0) / max(n[0], 1))
    weights, bias = fit(toxic, list(rows["own"]), list(rows["other"]), weight, len(telling))
    empty[telling] = weights
    return ToxicityModel(empty, bias)


def _score(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(batch["text"]))], ["doc_id", "score"])

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id and score, the chance that a reader would call its text toxic.

    Null and empty texts get the score of a text without telling words. Rows
    are independent: copies and rows without a doc_id each give their own row.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score(model), "doc_id long, score double")
