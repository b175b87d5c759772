"""Versions of the fraud model and which of them is in use.

A model is the node table of its forest. Promoting one first writes the table,
then adds one small file to the list of promotions, and the last promotion
counts. A run that stops midway leaves the list, and so the old model, as it was.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.forest import Forest
from cardsentry.sources.tables import is_folder

_PROMOTIONS = "number long, name string, nodes string"


class ModelVersion(NamedTuple):
    """A promoted model: its place in the order of promotions, its name, and the path of its node table."""

    number: int
    name: str
    nodes: str

    def load(self, spark: SparkSession) -> Forest:
        return Forest.load(spark, self.nodes)


def model_in_use(spark: SparkSession, store: str) -> ModelVersion | None:
    """The model promoted last in the folder ``store``; None if there is none yet."""
    try:
        is_folder(spark, f"{store}/promotions")
    except FileNotFoundError:
        return None
    last = spark.read.schema(_PROMOTIONS).parquet(f"{store}/promotions").orderBy(F.desc("number"), F.desc("nodes")).first()
    return last and ModelVersion(*last)


def promote_model(spark: SparkSession, store: str, name: str, nodes: DataFrame) -> ModelVersion:
    """Copy a forest's node table into ``store`` and put it in use; readers see the old model or the new one."""
    path = f"{store}/models/{uuid.uuid4().hex}"
    nodes.write.parquet(path)
    Forest.load(spark, path)  # a table that is no forest must not come into use
    before = model_in_use(spark, store)
    version = ModelVersion(before.number + 1 if before else 0, name, path)
    spark.createDataFrame([version], _PROMOTIONS).coalesce(1).write.mode("append").parquet(f"{store}/promotions")
    return version
