"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets have a Jaccard similarity of 0.75 or more.

1. Documents with equal sets form a class; one row stands for each class.
2. Every class gets 200 MinHash values. Classes that agree on all five values
   of a band share a bucket; a pair at similarity 0.75 shares none of the 40
   buckets with a chance of 2 in 100,000.
3. Every class is compared with the first one of its buckets. What this links
   is joined into components. Only members of one bucket that are still in
   different components are then compared with each other, in tiles of bounded
   size, so that a large group of copies costs no pair for each two.
4. A comparison reads the signatures batch by batch and drops a pair as soon
   as the posterior chance of a similarity of 0.75 falls below
   ``miss_probability``. Full sets confirm every pair that is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.arrays import hash_words, mixed, shingle_hashes, text_slices
from cardsentry.llm.graph import connected_components
from cardsentry.llm.tables import Workspace

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 40, 5
HASHES = BANDS * BAND_ROWS
BATCH = 40
TILE = 512

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a non-empty set of 64-bit shingle hashes."""
    low = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(folded), 2048):
        part = folded[None, at : at + 2048] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return low


@lru_cache
def least_matches(similarity: float, miss_probability: float) -> np.ndarray:
    """After each batch, the fewest equal values at which a pair may still reach ``similarity``.

    With m of n values equal and a flat prior, similarity follows a
    Beta(m + 1, n - m + 1) law; a pair goes when its mass from ``similarity``
    upwards is below ``miss_probability``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(s) + (n - m) * np.log1p(-s)
        mass = np.exp(log - log.max(axis=1, keepdims=True))
        tail = mass[:, s >= similarity].sum(axis=1) / mass.sum(axis=1)
        out.append(int(np.argmax(tail >= miss_probability)))
    return np.array(out)


def plausible(left: np.ndarray, right: np.ndarray, similarity: float, miss_probability: float) -> np.ndarray:
    """Indices of the signature pairs (rows of both) that survive every batch."""
    alive = np.arange(len(left))
    equal = np.zeros(len(left), dtype=np.int32)
    for k, least in enumerate(least_matches(similarity, miss_probability)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal = equal + (left[alive, part] == right[alive, part]).sum(axis=1)
        alive, equal = alive[equal >= least], equal[equal >= least]
    return alive


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(texts):
        hashes, bounds = shingle_hashes(hash_words(data, offsets), SHINGLE_WORDS)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[start:end])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            n, keys, signatures = [], [], []
            for shingles in _shingle_sets(part["text"]):
                n.append(len(shingles))
                keys.append(mixed(shingles).sum(dtype=np.uint64).tobytes() + mixed(~shingles).sum(dtype=np.uint64).tobytes())
                signatures.append(minhash(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = list(_shingle_sets(part["text"]))
            signatures = [minhash(s).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(signatures, pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "signature", "shingles"]
            )


def _matrix(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint32).reshape(-1, HASHES)


def _linked(one: bytes, other: bytes, similarity_percent: int) -> bool:
    both = np.frombuffer(one + other, dtype=np.uint64).copy()
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= similarity_percent * (len(both) - common)


def _links(similarity_percent: int, miss_probability: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            pairs = pairs.iloc[plausible(_matrix(pairs["signature"]), _matrix(pairs["signature_b"]), similarity_percent / 100, miss_probability)]
            linked = [_linked(*sets, similarity_percent) for sets in zip(pairs["shingles"], pairs["shingles_b"], strict=True)]
            yield pairs.loc[linked, ["a", "b"]]

    return compare


def _tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, dealt into tiles of bounded size.

    Members outside a bucket's largest component are probes; every probe meets
    every member in one of the tiles (i, j).
    """
    placed = members.join(components, "id", "left").select("bucket", "id", "band", F.coalesce("component", "id").alias("component"))
    open_buckets = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("n"),
        (F.sum("count") - F.max("count")).alias("n_probes"),
    ).where("n_probes > 0")
    tiles = lambda n: F.ceil(F.col(n) / TILE).cast("int")
    placed = placed.join(open_buckets, "bucket").withColumns({"across": tiles("n"), "down": tiles("n_probes")})
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    probes = placed.where("component <> main").select("*", own("down").alias("i"), every("across").alias("j"), F.lit(True).alias("probe"))
    others = placed.select("*", own("across").alias("j"), every("down").alias("i"), F.lit(False).alias("probe"))
    return probes.unionByName(others).select("bucket", "band", "i", "j", "probe", "id", "component")


def _tile_links(similarity_percent: int, miss_probability: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        probes, others = tile[tile["probe"]], tile[~tile["probe"]].reset_index(drop=True)
        found = []
        if len(probes) and len(others):
            band, signatures, components = tile["band"].iloc[0], _matrix(others["signature"]), others["component"].to_numpy(copy=True)
            for probe, signature in zip(probes.itertuples(), _matrix(probes["signature"]), strict=True):
                mine = components[others["id"] == probe.id]
                mine = mine[0] if len(mine) else probe.component
                apart = np.flatnonzero(components != mine)
                apart = apart[plausible(np.broadcast_to(signature, (len(apart), HASHES)), signatures[apart], similarity_percent / 100, miss_probability)]
                # Two that share several buckets are compared in the first of them.
                equal = signatures[apart] == signature
                apart, equal = (x[equal.reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1) == band] for x in (apart, equal))
                for other in apart[np.argsort(-equal.sum(axis=1), kind="stable")]:
                    if components[other] != mine and _linked(probe.shingles, others["shingles"][other], similarity_percent):
                        found.append((probe.id, others["id"][other]))
                        components[components == components[other]] = mine  # what one link joins needs no second one
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def near_duplicates(documents: DataFrame, similarity_percent: int = 75, miss_probability: float = 1e-5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (its group's smallest doc_id) and kept.

    ``kept`` marks the one document of each group that stays. A text without
    words links with nothing; one of fewer than five words is a single
    shingle. A row without a doc_id is kept and belongs to no group. Rows that
    share a doc_id count as one document. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "near_duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = work.keep(texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_key binary, signature binary"))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = work.keep(filled.groupBy("set_key").agg(F.min("doc_id").alias("id")))
    copies = filled.select("doc_id", "set_key").join(classes, "set_key").where("doc_id <> id").select("doc_id").distinct()
    single = filled.join(copies, "doc_id", "left_anti").select(F.col("doc_id").alias("id"), "signature")

    bucket = ", ".join(f"xxhash64({k}, substring(signature, {4 * BAND_ROWS * k + 1}, {4 * BAND_ROWS}))" for k in range(BANDS))
    entries = single.select("id", F.posexplode(F.expr(f"array({bucket})")).alias("band", "bucket"))
    members = work.keep(entries.join(entries.groupBy("bucket").count().where("count > 1"), "bucket").select("bucket", "band", "id"))
    buckets = members.groupBy("bucket", "band").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    buckets = work.keep(buckets)
    nodes = texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    nodes = work.keep(nodes.mapInArrow(_whole, "id long, signature binary, shingles binary").where("signature IS NOT NULL").dropDuplicates(["id"]))

    # Each class against that first member of its buckets with which it shares most of them.
    first = members.join(buckets.select("bucket", "first"), "bucket").where("id <> first").groupBy("id", "first").count()
    first = first.groupBy("id").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("b")).withColumnRenamed("id", "a")
    first = first.join(nodes.withColumnRenamed("id", "a"), "a").join(nodes.toDF("b", "signature_b", "shingles_b"), "b")
    links = work.keep(first.mapInPandas(_links(similarity_percent, miss_probability), "a long, b long"))

    # Then all that share a bucket and are still apart. Of buckets with the same members the one of the first band counts.
    distinct = buckets.groupBy("first", "n", "ids").agg(F.min_by("bucket", "band").alias("bucket")).select("bucket")
    tiles = _tiles(members.join(distinct, "bucket"), connected_components(links, work)).join(nodes, "id").groupBy("bucket", "i", "j")
    more = work.keep(tiles.applyInPandas(_tile_links(similarity_percent, miss_probability), "a long, b long"))

    components = connected_components(links.unionByName(more), work)
    groups = classes.join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    out = signed.join(groups, "set_key", "left")
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
