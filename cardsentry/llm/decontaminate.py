"""Documents that hold passages of a benchmark, found by greedy string tiling.

Runs of five words that a document shares with a benchmark item are the
seeds. Tiles grow from them, longest first and without overlap, until none is
left; an item counts as present when tiles cover enough of its words. The
order of the tiles does not matter, so reordered passages are caught too.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from cardsentry.llm.arrays import hash_words, mixed, shingle_hashes, text_slices

TILE_WORDS = 5
BLOCK_BYTES = 8_000_000

_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
# Scripts that put no spaces between words.
_UNSPACED = "Han Hiragana Katakana Thai Lao Khmer Myanmar Yi Javanese Balinese Tai_Le New_Tai_Lue Tai_Tham Tai_Viet".split()


@lru_cache
def _word_breaks() -> str:
    """A pattern for what ends a word beyond ASCII: punctuation, symbols and spaces, or (as its group) a character of an unspaced script."""
    marks = [c for c in range(128, 0x110000) if unicodedata.category(chr(c))[0] in "PSZ" or c in (0x200B, 0xFEFF)]
    starts = [c for c, before in zip(marks, [0, *marks], strict=False) if c != before + 1]
    ends = [c for c, after in zip(marks, [*marks[1:], 0], strict=True) if c != after - 1]
    ranges = "".join(f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in zip(starts, ends, strict=True))
    return f"[{ranges}]|([{''.join(f'\\p{{{s}}}' for s in _UNSPACED)}])"


def _spaced(texts: pa.Array) -> pa.Array:
    """Lower-case texts whose words are runs of characters other than ASCII punctuation."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _word_breaks(), " \\1 ")


def _free_runs(free: np.ndarray, size: int) -> np.ndarray:
    """For each place with ``size`` places from it on, whether all of these are free."""
    total = np.concatenate([[0], np.cumsum(free)])
    return total[size:] - total[:-size] == size


def tile_coverage(item: np.ndarray, text: np.ndarray, tile_words: int) -> float:
    """Share of an item's words that greedy string tiling covers; both are hashes of windows of ``tile_words`` words.

    As in running Karp-Rabin, the search length halves from round to round,
    hashes of longer runs are made from those of shorter ones, and a match
    grows as far as it can before its words are marked on both sides.
    """
    levels = [(item, text)]
    while min(map(len, levels[-1])) > (step := 1 << len(levels) - 1):
        levels.append(tuple(mixed(x[:-step] * np.uint64(0x9E3779B97F4A7C15) + x[step:]) for x in levels[-1]))
    free_item, free_text = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool)
    covered = 0
    for level in reversed(range(len(levels))):
        in_item, in_text = levels[level]
        size = 1 << level
        while True:
            open_text = _free_runs(free_text, size)
            places = np.flatnonzero(_free_runs(free_item, size) & np.isin(in_item, in_text[open_text]))
            if not len(places):
                break
            i = int(places[0])
            t = int(np.argmax(open_text & (in_text == in_item[i])))
            more = min(len(item) - i, len(text) - t)
            same = (item[i : i + more] == text[t : t + more]) & free_item[i : i + more] & free_text[t : t + more]
            words = (more if same.all() else int(np.argmin(same))) + tile_words - 1
            covered += words
            free_item[max(0, i - tile_words + 1) : i + words] = False
            free_text[max(0, t - tile_words + 1) : t + words] = False
    return covered / (len(item) + tile_words - 1)


class _Block:
    """Benchmark items of one block: their word windows, and the items of each window hash in sorted order."""

    def __init__(self, ids: list[int], texts: list[str], tile_words: int) -> None:
        self.tile_words = tile_words
        self.ids: list[int] = []
        self.windows: list[np.ndarray] = []
        for first, data, offsets in text_slices(_spaced(pa.array(texts, pa.large_string()))):
            words = hash_words(data, offsets, _PUNCTUATION)
            windows = shingle_hashes(words, tile_words)
            for i in np.flatnonzero(np.diff(words.bounds) >= tile_words).tolist():
                self.ids.append(ids[first + i])
                self.windows.append(windows.hashes[windows.bounds[i] : windows.bounds[i + 1]])
        distinct = [np.unique(w) for w in self.windows]
        hashes = np.concatenate([np.zeros(0, np.uint64), *distinct])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.repeat(np.arange(len(distinct)), [len(d) for d in distinct])[order]

    def found(self, windows: np.ndarray, least: float) -> tuple[list[int], float]:
        """Items that tiles of these windows cover to ``least`` or more, and the largest share."""
        distinct = np.unique(windows)
        low, high = (np.searchsorted(self.hashes, distinct, side) for side in ("left", "right"))
        owners = np.concatenate([self.owners[a:b] for a, b in zip(low, high, strict=True) if b > a])
        items, most = [], 0.0
        for owner, shared in zip(*np.unique(owners, return_counts=True), strict=True):
            item = self.windows[owner]
            # Shared windows that are apart cover at most tile_words words each.
            if len(item) == len(np.unique(item)) and shared * self.tile_words < least * (len(item) + self.tile_words - 1):
                continue
            share = tile_coverage(item, windows, self.tile_words)
            if share >= least:
                items.append(int(self.ids[owner]))
                most = max(most, share)
        return items, most


def _mark(block: _Block, least: float):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, shares = batch["benchmark_items"].to_pylist(), batch["benchmark_coverage"].to_pylist()
            for first, data, offsets in text_slices(_spaced(batch["text"].cast(pa.large_string()))):
                windows, bounds = shingle_hashes(hash_words(data, offsets, _PUNCTUATION), block.tile_words)
                at = np.searchsorted(block.hashes, windows)
                hit = block.hashes[np.minimum(at, len(block.hashes) - 1)] == windows
                rows = np.unique(np.searchsorted(bounds, np.flatnonzero(hit), "right") - 1)
                for row in rows.tolist():
                    more, share = block.found(windows[bounds[row] : bounds[row + 1]], least)
                    items[first + row] += more
                    shares[first + row] = max(shares[first + row], share)
            names = batch.schema.names
            columns = [*batch.columns[:-2], pa.array(items, pa.list_(pa.int64())), pa.array(shares, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return mark


def with_benchmark_items(documents: DataFrame, benchmark: DataFrame, least_coverage: float = 0.5, tile_words: int = TILE_WORDS) -> DataFrame:
    """The documents with ``benchmark_items`` (ids of the items they hold) and ``benchmark_coverage`` (largest share found).

    Benchmark items go to the tasks in blocks of bounded size, so a benchmark
    of any size works; documents are never shuffled. Case and punctuation are
    ignored. In scripts without spaces between words, such as Chinese or Thai,
    each character counts as a word. Items of fewer than ``tile_words`` words cannot be told from
    chance and are not searched. Null and empty texts hold no items. Columns
    of the input with the names of the two results are replaced; all others
    stay, as do repeated rows and rows without an id.
    """
    marked = documents.withColumns({
        "benchmark_items": F.array().cast("array<long>"), "benchmark_coverage": F.lit(0.0),
    })
    columns = [c for c in marked.columns if c not in ("benchmark_items", "benchmark_coverage")]
    marked = marked.select(*columns, "benchmark_items", "benchmark_coverage")
    schema = StructType([f for f in marked.schema if f.name in columns]).add("benchmark_items", ArrayType(LongType())).add("benchmark_coverage", DoubleType())
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        block = _Block([r["item_id"] for r in rows], [r["text"] for r in rows], tile_words) if rows else None
        if block and len(block.hashes):
            marked = marked.mapInArrow(_mark(block, least_coverage), schema)
    return marked
