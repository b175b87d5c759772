"""Fitting, evaluating, saving and loading the fraud forest with Spark ML.

The fit uses Spark ML's distributed ``RandomForestClassifier`` (histogram
aggregation on the executors). Its input is the balanced training set, which
is small compared with the history, so it is laid out in a fixed order
(:func:`stable_layout`) and persisted before the many passes of tree growing:
the same seed then gives the same forest however the history was partitioned.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schemas import FEATURES, KEY, LABEL

FOREST_PARAMS = {"numTrees": 100, "maxDepth": 5, "seed": 42}


def assembler(features: tuple[str, ...] = FEATURES) -> VectorAssembler:
    """Packs the features, in order, into one vector; no scaling or encoding."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def forest(**params) -> RandomForestClassifier:
    """The fraud forest: 100 trees of depth at most 5, seeded; other settings are Spark defaults."""
    merged = {**FOREST_PARAMS, **params}
    return RandomForestClassifier(labelCol=LABEL, featuresCol="features", **merged)


def train(balanced: DataFrame, features: tuple[str, ...] = FEATURES, layout_partitions: int | None = None,
          **params) -> PipelineModel:
    """Fit assembler + forest on a balanced set; fails clearly if a class is missing."""
    counts = {r[LABEL]: r["n"] for r in balanced.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    missing = [c for c in (0, 1) if not counts.get(c)]
    if missing:
        raise ValueError(f"cannot train the fraud forest: no training rows with {LABEL} = {missing}")
    n_parts = layout_partitions or max(1, balanced.sparkSession.sparkContext.defaultParallelism)
    stable = stable_layout(balanced, [KEY, *features, LABEL], n_parts)
    stable = stable.withColumn(LABEL, F.col(LABEL).cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[assembler(features), forest(**params)]).fit(stable)
    finally:
        stable.unpersist()


def stable_layout(df: DataFrame, columns: list[str], partitions: int) -> DataFrame:
    """``df`` spread over ``partitions`` by content alone, copies included.

    Identical rows are counted first (map-side partial aggregation collapses a
    large group of copies before the shuffle), then re-expanded with a copy
    number; hashing row and copy number spreads even a huge group of copies
    evenly, and the result does not depend on how ``df`` was partitioned.
    """
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    expanded = counted.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return (
        expanded.repartition(partitions, *columns, "_copy")
        .sortWithinPartitions(*columns, "_copy")
        .drop("_copy")
    )


def predict(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Model output with the fraud probability exposed as a plain double ``p_fraud``."""
    out = model.transform(df)
    return out.withColumn("p_fraud", vector_to_array(F.col("probability"))[1])


def accuracy(predictions: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the label; NULL for no rows."""
    return predictions.agg(
        F.avg((F.col(LABEL).cast("double") == F.col("prediction").cast("double")).cast("double")).alias("accuracy")
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Rows per (label, prediction) that occurs, ascending; empty cells have no row."""
    return (
        predictions.groupBy(F.col(LABEL).cast("int").alias(LABEL), F.col("prediction").cast("double").alias("prediction"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(LABEL, "prediction")
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save the pipeline, replacing any earlier copy at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)
