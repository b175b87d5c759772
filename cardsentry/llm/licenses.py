"""License notices in documents, with up to a few edits.

A notice of at most k edits, cut into k + 1 pieces, has one piece unharmed
(the pigeonhole principle). Plain substring search finds the pieces; bounded
fuzzy matching then checks the few characters around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A phrase of lower-case words; up to ``edits`` characters outside ``exact`` may be inserted, deleted or replaced."""

    phrase: str
    label: str
    edits: int
    exact: str = ""


# Short phrases, short names and version numbers stand as they are: one edit turns them into another license.
NOTICES = (
    Notice("under the mit license", "mit", 2, " mit "),
    Notice("apache license version 2", "apache-2", 2, " 2"),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("gnu general public license", "gpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 2),
)

_LOWER = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

_SCHEMA = "doc_id long, n_words long, notices array<struct<phrase:string,label:string,first_word:long,text:string,edits:int>>"
_FOUND = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("text", pa.string()), ("edits", pa.int32())]))


class _Search:
    """One notice, ready to look for: its pieces with their place in the phrase, and the pattern that verifies a hit."""

    def __init__(self, notice: Notice) -> None:
        self.notice = notice
        phrase, n = notice.phrase.encode(), notice.edits + 1
        cuts = [len(phrase) * i // n for i in range(n + 1)]
        self.pieces = [(start, phrase[start:end]) for start, end in zip(cuts, cuts[1:], strict=False)]
        exact = notice.exact.encode()
        parts = phrase.split(exact, 1) if exact else [phrase]
        within = [b"(?:%s){e<=%d}" % (regex.escape(part, literal_spaces=True), notice.edits) if part else b"" for part in parts]
        self.pattern = regex.compile(b"(?b)(?<= )" + regex.escape(exact, literal_spaces=True).join(within) + b"(?= )")
        self.length = len(phrase)

    def spans(self, words: bytes) -> dict[int, tuple[int, int]]:
        """start -> (end, edits) of the matches in words joined and enclosed by single spaces."""
        found, seen = {}, set()
        for offset, piece in self.pieces:
            at = words.find(piece)
            while at >= 0:
                start = at - offset
                if start not in seen:
                    seen.add(start)
                    left = max(0, start - self.notice.edits - 1)
                    match = self.pattern.search(words, left, start + self.length + self.notice.edits + 1)
                    edits = sum(match.fuzzy_counts) if match else 0
                    # Each side of the exact part may have all edits, so their sum is checked here.
                    if match and edits <= self.notice.edits and (match.start() not in found or edits < found[match.start()][1]):
                        found[match.start()] = match.end(), edits
                at = words.find(piece, at + 1)
        return _apart(found)


def _apart(found: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """Of overlapping matches the one with the fewest edits, then the first."""
    kept, clear = {}, -1
    for start, (end, edits) in sorted(found.items()):
        if start < clear:
            last = next(reversed(kept))
            if edits >= kept[last][1]:
                continue
            del kept[last]
        kept[start] = end, edits
        clear = end
    return kept


def _scan(notices: Sequence[Notice]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [_Search(n) for n in notices]
        for batch in batches:
            counts, rows = [], []
            for text in batch["text"].cast(pa.large_binary()):
                words = (text.as_py() or b"").translate(_LOWER).split()
                counts.append(len(words))
                joined = b" %s " % b" ".join(words)
                hits = sorted((start, end, edits, s.notice) for s in searches for start, (end, edits) in s.spans(joined).items())
                found, word, upto = [], -1, 0
                for start, end, edits, notice in hits:
                    word, upto = word + joined.count(b" ", upto, start), start
                    found.append((notice.phrase, notice.label, word, joined[start:end].decode(errors="replace"), edits))
                rows.append([dict(zip(("phrase", "label", "first_word", "text", "edits"), x, strict=True)) for x in found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(rows, _FOUND)], ["doc_id", "n_words", "notices"])

    return scan


def license_notices(documents: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words and ``notices`` in text order, each with its words and number of edits.

    Texts are lower-cased (A-Z) and read as words of letters, digits and
    characters beyond ASCII, so punctuation and line breaks inside a notice do
    not matter. Null and empty texts have no words and no notices. Rows are
    independent: copies and rows without a doc_id each give their own row.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan(tuple(notices)), _SCHEMA)
