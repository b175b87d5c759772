"""Byte-level BPE encoding and decoding, with DuckDB queries over the words of each partition.

A text is cut into words by the tokenizer's split pattern. Each task encodes
each distinct word once: its bytes are rows, joined in pairs to the merge
table, and a recursive query contracts the leftmost pair of lowest rank in
every word until no pair is left. Decoding joins the ids to the vocabulary
and puts the bytes together in order.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.arrays import mixed

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The split never joins what stands before a blank run to what follows, so texts are first cut here, and equal chunks only once more.
_BLANK = r"\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")

ROWS_A_QUERY = 100_000
KEPT = 600_000  # distinct chunks, and distinct decoded segments, that a worker remembers
LONG_WORD = 200
SLICE_BYTES = 1 << 19  # of text, or of token ids, that are in work at a time

_MERGE = """
WITH RECURSIVE step(word, pos, tok, best, gone) AS (
  SELECT word, pos, tok::BIGINT, -1::BIGINT, -1 FROM start
  UNION ALL
  (WITH live AS (
     SELECT word, pos, CASE WHEN pos = best & 4294967295 THEN best >> 32 ELSE tok END AS tok
     FROM step WHERE pos <> gone AND best IS NOT NULL
   ), paired AS (
     SELECT word, pos, tok, next, rank << 32 | pos AS key
     FROM (SELECT word, pos, tok, lead(pos) OVER w AS next, CASE WHEN lead(word) OVER w = word THEN tok << 32 | lead(tok) OVER w END AS pair
           FROM live WINDOW w AS (ORDER BY pos)) LEFT JOIN merges USING (pair)
   ), top AS (
     SELECT word, min(key) AS best, coalesce(arg_min(next, key), -1) AS gone FROM paired GROUP BY word
   )
   SELECT word, pos, tok, top.best, top.gone FROM paired JOIN top USING (word))
)
SELECT word, tok::INT AS tok FROM step WHERE best IS NULL ORDER BY word, pos
"""

# For long words: where no merge can come between, all pairs of the lowest rank are contracted in one step, every second of a run.
_MERGE_LONG = """
WITH RECURSIVE step(word, pos, tok, alive) AS (
  SELECT word, pos, tok::BIGINT, true FROM start
  UNION ALL
  (WITH paired AS (
     SELECT word, pos, tok, rank, together
     FROM (SELECT word, pos, tok, tok << 32 | lead(tok) OVER (PARTITION BY word ORDER BY pos) AS pair
           FROM step WHERE alive) LEFT JOIN merges USING (pair)
   ), found AS (
     SELECT *, min(rank << 32 | pos) OVER (PARTITION BY word) AS best, row_number() OVER (PARTITION BY word ORDER BY pos) AS i FROM paired
   ), hits AS (
     SELECT *, coalesce(rank = best >> 32 AND (together OR pos = best & 4294967295), false) AS hit FROM found
   ), runs AS (
     SELECT *, i - row_number() OVER (PARTITION BY word, hit ORDER BY i) AS run FROM hits
   ), turns AS (
     SELECT *, hit AND row_number() OVER (PARTITION BY word, hit, run ORDER BY i) % 2 = 1 AS contract FROM runs
   )
   SELECT word, pos, CASE WHEN contract THEN rank ELSE tok END, best IS NOT NULL
   FROM (SELECT *, coalesce(lag(contract) OVER (PARTITION BY word ORDER BY i), false) AS gone FROM turns) WHERE NOT gone)
)
SELECT word, tok::INT AS tok FROM step WHERE NOT alive ORDER BY word, pos
"""

_DECODE = "SELECT string_agg(hex, '' ORDER BY pos) AS hex FROM ids JOIN vocabulary USING (id) GROUP BY segment ORDER BY segment"


def read_ranks(path: str) -> bytes:
    """The rank file of a byte-level tokenizer: a base64 token and its rank a line."""
    with open(path, "rb") as file:
        return file.read()


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts`` and have these sizes, in a row."""
    return values[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


class _Tokenizer:
    """A DuckDB connection with the merge table and vocabulary, and the chunks already encoded."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        pairs, merged, interrupts = [], [], set()
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
                    interrupts.update(r for r in (left, right) if r > rank)
        # Queries are small, but for words of millions of letters; nothing may spill to a disk of the machine.
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "1GB", "temp_directory": ""})
        table = pa.table({"pair": pa.array(pairs, pa.int64()), "rank": pa.array(merged, pa.int64()), "together": [r not in interrupts for r in merged]})
        self._create("merges", table)
        self._create("vocabulary", pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "hex": [t.hex() for t in self.ranks]}))
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        # A token that begins with a space opens a new segment of ids when decoding.
        self.opens = np.zeros(max(self.ranks.values()) + 1, dtype=bool)
        self.opens[[rank for token, rank in self.ranks.items() if token.startswith(b" ")]] = True
        self.split = regex.compile(SPLIT_PATTERN)
        self._forget()
        self._forget_segments()

    def _create(self, name: str, rows: pa.Table) -> None:
        self.db.register("rows", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def _forget(self) -> None:
        self.chunks: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _forget_segments(self) -> None:
        """Decoded segments by ascending key: where the bytes of each begin in ``decoded``, and how many there are."""
        self.keys, self.decoded = np.zeros(0, np.uint64), np.zeros(0, np.uint8)
        self.segments = np.zeros((2, 0), np.int64)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        first = size = 0
        for i, word in enumerate([*words, None]):
            if word is None or size + len(word) > ROWS_A_QUERY and i > first:
                part = words[first:i]
                if part:
                    merged = self._merge_rows(part, _MERGE_LONG if len(part[0]) > LONG_WORD else _MERGE)
                    ids.append(merged["tok"].to_numpy())
                    sizes.append(np.bincount(merged["word"].to_numpy(), minlength=len(part)))
                first, size = i, 0
            size += len(word or b"")
        return np.concatenate(ids), np.concatenate(sizes)

    def _merge_rows(self, words: list[bytes], query: str) -> pa.Table:
        sizes = np.array([len(w) for w in words])
        letters = np.frombuffer(b"".join(words), dtype=np.uint8)
        pos = np.arange(len(letters))  # counted through all words, so one sort orders them
        rows = {"word": np.repeat(np.arange(len(words), dtype=np.int32), sizes), "pos": pos.astype(np.int32), "tok": self.bytes[letters]}
        self.db.register("start", pa.table(rows))
        return self.db.sql(query).to_arrow_table()

    def _keep(self, chunks: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.chunks.update(zip(chunks, range(len(self.chunks), len(self.chunks) + len(chunks)), strict=True))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes, dtype=np.int64)])
        self.ids = np.concatenate([self.ids, ids])

    def _ids_of(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of kept chunks in a row, and how many each has."""
        sizes = self.starts[index + 1] - self.starts[index]
        return _runs(self.ids, self.starts[index], sizes), sizes

    def _learn(self, chunks: list[str]) -> None:
        cut = [self.split.findall(c) for c in chunks]
        new = [w for w in dict.fromkeys(w for words in cut for w in words) if w not in self.chunks]
        whole = [w for w in new if w.encode() in self.ranks]
        self._keep(whole, np.array([self.ranks[w.encode()] for w in whole], dtype=np.int32), np.ones(len(whole), np.int64))
        for long in (False, True):
            rest = [w for w in new if w not in self.chunks and (len(w.encode()) > LONG_WORD) == long]
            self._keep(rest, *self.merge([w.encode() for w in rest]))
        joined = [(c, words) for c, words in zip(chunks, cut, strict=True) if len(words) > 1]
        ids, sizes = self._ids_of(np.array([self.chunks[w] for _, words in joined for w in words], dtype=np.int64))
        first = np.cumsum([0, *(len(words) for _, words in joined)])[:-1]
        self._keep([c for c, _ in joined], ids, np.add.reduceat(sizes, first) if joined else sizes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        if len(self.chunks) > KEPT:
            self._forget()
        cut = [_CHUNK.findall(t) for t in texts]
        new = list(dict.fromkeys(filterfalse(self.chunks.__contains__, chain.from_iterable(cut))))
        if new:
            self._learn(new)
        ids, sizes = self._ids_of(np.fromiter(map(self.chunks.__getitem__, chain.from_iterable(cut)), dtype=np.int64))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids, ends[np.concatenate([[0], np.cumsum([len(c) for c in cut], dtype=np.int64)])]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each text. Texts are cut at tokens that begin with a space; equal segments are decoded once."""
        opens = np.zeros(len(ids) + 1, dtype=bool)
        opens[:-1] = self.opens[ids]
        opens[bounds] = True
        starts = np.flatnonzero(opens)
        if len(starts) < 2:
            return [b""] * (len(bounds) - 1)
        base = np.uint64(0x9E3779B97F4A7C15)
        size = np.diff(starts)
        place = np.arange(len(ids)) - np.repeat(starts[:-1], size)
        keys = np.add.reduceat(mixed((ids.astype(np.uint64) + np.uint64(1)) * base + place.astype(np.uint64)), starts[:-1])
        distinct, first, segment = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT:
            self._forget_segments()
        new = np.searchsorted(self.keys, distinct, "right") == np.searchsorted(self.keys, distinct)
        if new.any():
            self._learn_segments(distinct[new], ids, starts[first[new]], size[first[new]])
        begins, sizes = self.segments[:, np.searchsorted(self.keys, distinct)[segment]]
        decoded = _runs(self.decoded, begins, sizes).tobytes()
        at = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)].tolist()
        return [decoded[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]

    def _learn_segments(self, keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        pos = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.db.register("ids", pa.table({"segment": np.repeat(np.arange(len(keys)), sizes), "pos": pos, "id": _runs(ids, starts, sizes)}))
        pieces = self.db.sql(_DECODE).to_arrow_table()["hex"].to_pylist()
        sizes = np.array([len(p) // 2 for p in pieces], dtype=np.int64)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.segments = np.insert(self.segments, at, [len(self.decoded) + np.cumsum(sizes) - sizes, sizes], axis=1)
        self.decoded = np.concatenate([self.decoded, np.frombuffer(bytes.fromhex("".join(pieces)), dtype=np.uint8)])


@lru_cache(1)
def _tokenizer(ranks: bytes) -> _Tokenizer:
    return _Tokenizer(ranks)


def _slices(batches: Iterator[pa.RecordBatch], column: str, width: int = 1) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``SLICE_BYTES`` in ``column``, one row at least; ``width`` is the size of one of its values."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]) if width == 1 else pc.list_value_length(batch[column])
        ends = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) * width
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def _encode(ranks: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            ids, bounds = _tokenizer(ranks).encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))], ["doc_id", "ids"])

    return encode


def _decode(ranks: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "ids", 4):
            ids = batch["ids"].fill_null([])
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(_tokenizer(ranks).decode(flat, bounds), pa.binary())], ["doc_id", "ids", "decoded"])

    return decode


def _round_trip(ranks: bytes):
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _encode(ranks)(batches):
            yield from _decode(ranks)(iter([batch]))
        _tokenizer.cache_clear()  # later stages may use this worker, too

    return both


def round_trip(documents: DataFrame, ranks: bytes) -> DataFrame:
    """:func:`encode` and :func:`decode` in one pass, so that each task needs one worker and one vocabulary."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_round_trip(ranks), "doc_id long, ids array<int>, decoded binary")


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """One row per document: doc_id and the token ids of its whole text, without special tokens.

    Null and empty texts have no ids. Rows are independent: copies and rows
    without a doc_id each give their own row; other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encode(ranks), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids) with the bytes that the ids stand for; null ids give no bytes."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(ranks), "doc_id long, ids array<int>, decoded binary")
