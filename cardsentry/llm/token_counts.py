"""Token counts per document in flat token files that have no index.

A file is one row of token ids; an end-of-document id closes each document.
Files are cut into blocks that tasks search at once; a running scan over one
summary row a block then tells where a document began that ends further on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.files import open_store
from cardsentry.llm.tables import Workspace

BLOCK_TOKENS = 4_000_000


def _search(separator: int, dtype: str, block_tokens: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype(dtype).itemsize
        for batch in batches:
            for path, length, block in zip(*(batch[c].to_pylist() for c in ("path", "length", "block")), strict=True):
                store, name = open_store(path)
                total, first = length // width, block * block_tokens
                with store.open_input_file(name) as file:
                    data = file.read_at(min(block_tokens, total - first) * width, first * width)
                tokens = np.frombuffer(data, dtype=dtype)
                ends = first + np.flatnonzero(tokens == separator)
                if first + len(tokens) == total and len(tokens) and tokens[-1] != separator:
                    ends = np.append(ends, total)  # the last document of a file may lack its end
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "ends"]
                )

    return search


def count_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files under ``path``: path, document (from 0), start and n_tokens.

    ``separator`` is the end-of-document id and isn't counted. Two separators
    in a row enclose an empty document; tokens after the last one form a
    document too. Empty files have none. Bytes beyond the last whole token
    are ignored. Order within a file is that of the tokens.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).select("path", "length").where(f"length >= {width}")
    last = F.floor((F.floor(F.col("length") / width) - 1) / block_tokens)
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    n = blocks.count()
    blocks = blocks.repartition(max(1, min(n, 20_000)), "path", "block")
    found = Workspace(spark, "token_counts").keep(blocks.mapInArrow(_search(separator, dtype, block_tokens), "path string, block long, ends array<long>"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.last("last", ignorenulls=True).over(earlier), F.lit(-1)).alias("open"),
    )
    documents = found.join(carried, ["path", "block"]).select("path", "before", "open", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return documents.select("path", (F.col("before") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
