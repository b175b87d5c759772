"""Language identification with interpolated Kneser-Ney character models.

Texts are read as lower-case letters of any script with one mark between words.
A letter takes 16 bits, so up to four of them make a 64-bit key. Each model
keeps these keys in a sorted array beside the log-probabilities of all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
BITS = 16
SLICE_CHARS = 1 << 18
UNKNOWN = "und"


@lru_cache
def _letter_codes() -> np.ndarray:
    """For every character its lower-case letter's code, 0 for what is no letter; only rare letters beyond 16 bits share one."""
    codes = np.zeros(0x110000, dtype=np.uint16)
    for c in range(0x110000):
        if chr(c).isalpha():
            codes[c] = ord(chr(c).lower()[0]) % 0xFFFF + 1
    return codes


def _shorter(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` letters of n-grams."""
    return grams & np.uint64((1 << BITS * order) - 1)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the four letters that end at each letter of the texts, words apart, and where each text's begin."""
    joined = "\n" + "\n".join(texts) + "\n"
    codes = _letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    kept = codes > 0
    kept[1:] |= kept[:-1]  # the first mark after a word closes it
    kept[0] = True
    before = np.concatenate([[0], np.cumsum(kept)])
    codes = codes[kept].astype(np.uint64)
    gram, last = codes.copy(), codes
    for back in range(1, ORDER):
        earlier = np.zeros_like(codes)
        earlier[back:] = codes[:-back]
        last = np.where(last > 0, earlier, 0) if back > 1 else earlier
        gram |= last << np.uint64(BITS * back)
    return gram[1:], before[np.concatenate([[1], ends + 1])] - 1


class _Table(NamedTuple):
    """One order: sorted n-gram keys, their log-probabilities by language, and the weight left for shorter ones by history."""

    grams: np.ndarray
    log_p: np.ndarray
    histories: np.ndarray
    log_rest: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModel(NamedTuple):
    languages: list[str]
    tables: list[_Table]
    limits: np.ndarray | None = None

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each n-gram's last letter after the others, a column a language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), -BITS * np.log(2), dtype=np.float32)
        table = self.tables[order - 1]
        at, seen = _find(table.grams, grams)
        out = table.log_p[at]
        if not seen.all():
            rare = grams[~seen]
            shorter = self.log_probabilities(_shorter(rare, order - 1), order - 1)
            at, known = _find(table.histories, rare >> np.uint64(BITS))
            out[~seen] = shorter + np.where(known[:, None], table.log_rest[at], 0)
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log-probability a letter by text and language, and the number of letters."""
        grams, bounds = ngrams(texts)
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.log_probabilities(grams), axis=0, dtype=np.float64)])
        letters = np.diff(np.concatenate([[0], np.cumsum(_shorter(grams, 1) > 0)])[bounds])
        n = np.diff(bounds)
        return (sums[bounds[:-1]] - sums[bounds[1:]]) / np.maximum(n, 1)[:, None], letters


def kneser_ney(counts: pd.DataFrame) -> LanguageModel:
    """Models of all languages from ``counts(lang, gram, n)`` of the longest n-grams.

    A shorter n-gram counts once for each letter seen before it.
    """
    languages = sorted(counts["lang"].unique())
    grams, row = np.unique(counts["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    n = np.zeros((len(grams), len(languages)))
    np.add.at(n, (row, np.searchsorted(languages, counts["lang"])), counts["n"].to_numpy(np.float64))
    by_order = [(grams, n)]
    for order in range(ORDER - 1, 0, -1):
        longer, n = by_order[0]
        grams, row = np.unique(_shorter(longer, order), return_inverse=True)
        continued = np.zeros((len(grams), len(languages)))
        np.add.at(continued, row, n > 0)
        by_order.insert(0, (grams, continued))
    model = LanguageModel(languages, [])
    for order, (grams, n) in enumerate(by_order, 1):
        once, twice = (n == 1).sum(axis=0), (n == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        histories, row = np.unique(grams >> np.uint64(BITS), return_inverse=True)
        total, kinds = np.zeros((2, len(histories), len(languages)))
        np.add.at(total, row, n)
        np.add.at(kinds, row, n > 0)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        shorter = np.exp(model.log_probabilities(_shorter(grams, order - 1), order - 1))
        p = np.maximum(n - discount, 0) / np.maximum(total[row], 1) + rest[row] * shorter
        model.tables.append(_Table(grams, np.log(p).astype(np.float32), histories, np.log(rest).astype(np.float32)))
    return model


def _slices(texts: list[str]) -> Iterator[slice]:
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_CHARS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, langs = np.array(batch["text"].to_pylist(), dtype=object), np.array(batch["lang"].to_pylist(), dtype=object)
        for lang in set(langs.tolist()):
            own = texts[langs == lang].tolist()
            for part in _slices(own):
                grams, n = np.unique(ngrams(own[part])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from, and where there is no id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def learn_languages(documents: DataFrame) -> LanguageModel | None:
    """Count all documents with a known language, held-out ones apart; None if there are none."""
    known = documents.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = counts[counts["n"] > 0]
    if counts.empty:
        return None
    model = kneser_ney(counts)
    scored = known.select("lang", "text").mapInArrow(_score(model, ("lang",)), f"lang string, {_SCORED}")
    e, weight = F.col("cross_entropy"), F.col("letters")
    moments = scored.where("lang = lang_pred").groupBy("lang").agg(
        F.count("*").alias("texts"), F.sum(weight).alias("letters"), F.sum(e * weight).alias("first"), F.sum(e * e * weight).alias("second")
    )
    return _calibrated(model, moments.toPandas())


def _calibrated(model: LanguageModel, moments: pd.DataFrame) -> LanguageModel:
    """Set, for each language, the mean cross-entropy of its own documents and how it varies, between documents and by length.

    A language with fewer than 20 recognised documents takes the figures of all.
    """
    limits = np.zeros((len(model.languages), 3))
    for i, lang in enumerate(model.languages):
        own = moments[moments["lang"] == lang]
        texts, letters, first, second = (own if own["texts"].sum() >= 20 else moments)[["texts", "letters", "first", "second"]].sum()
        if texts:
            mean = first / letters
            spread = max(second - mean * first, 0.0)
            limits[i] = mean, spread / letters, spread / texts
        else:
            limits[i] = np.inf, 0, 0
    return model._replace(limits=limits)


_SCORED = "lang_pred string, score double, cross_entropy double, letters long, accepted boolean"


def _score(model: LanguageModel, keep: tuple[str, ...], deviations: float = 6.0, margin: float = 1.0):
    """Scores of the rows' texts behind the columns ``keep``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in _slices(texts):
                entropy, letters = model.cross_entropies(texts[part])
                best = entropy.argmin(axis=1)
                own = entropy[np.arange(len(best)), best]
                # The posterior after twenty letters of this text; longer texts don't add certainty about their kind.
                share = 1 / np.exp(-20 * (entropy - own[:, None])).sum(axis=1)
                accepted = letters > 0
                if model.limits is not None:
                    mean, between, by_letter = model.limits[best].T
                    accepted = accepted & (own <= mean + margin + deviations * np.sqrt(between + by_letter / np.maximum(letters, 1)))
                best = np.where(letters > 0, best, len(names) - 1)
                columns = [batch[c].slice(part.start, part.stop - part.start) for c in keep]
                columns += [pa.array(names[best], pa.string()), pa.array(np.where(letters > 0, share, 0.0)), pa.array(own)]
                columns += [pa.array(letters.astype(np.int64)), pa.array(accepted)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, *(c.split()[0] for c in _SCORED.split(", "))])

    return score


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: doc_id, lang_pred, score, cross_entropy, letters, accepted.

    The language with the lowest cross-entropy wins. ``accepted`` is false for
    texts whose letters are much less likely than those of that language's own
    documents (by a margin that mixed texts and long codes stay within), and
    for those without a letter, null and empty ones included: these are
    ``und``, as is everything without a model. Copies and rows without a doc_id each give
    their own row; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if model is None:
        return rows.selectExpr("doc_id", f"'{UNKNOWN}' AS lang_pred", "0D AS score", "0D AS cross_entropy", "0L AS letters", "false AS accepted")
    return rows.mapInArrow(_score(model, ("doc_id",)), f"doc_id long, {_SCORED}")


def accepted_documents(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``documents`` that :func:`identify_languages` accepts, unchanged; they aren't shuffled."""
    if model is None:
        return documents.where("false")

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches(_score(model, ())(iter([batch.select(["text"])]))) if batch.num_rows else None
            yield batch.filter(found["accepted"].combine_chunks()) if found else batch

    return documents.mapInArrow(accept, documents.schema)
