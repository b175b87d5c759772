"""The real probability of fraud behind a forest's score.

A forest trained on balanced classes scores far too high. Isotonic regression
finds, for every score, the share of fraud among past transactions with such
scores, never falling as the score rises.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schemas import LABEL

# Scores are rounded to this many places, which bounds the number of different ones.
PLACES = 6


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """Calibration from labelled rows with their ``p_fraud``; None without rows.

    Equal scores become one weighted row first, so the regression sees at most
    a million rows, however long the history is.
    """
    fraud = F.avg((F.col(LABEL) == 1).cast("double"))
    shares = scored.groupBy(F.round("p_fraud", PLACES).alias("p_fraud")).agg(fraud.alias("share"), F.count("*").cast("double").alias("rows"))
    shares = shares.checkpoint()
    if shares.isEmpty():
        return None
    return IsotonicRegression(featuresCol="p_fraud", labelCol="share", weightCol="rows", predictionCol="p_calibrated").fit(shares)


def calibrate(scored: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """``scored`` with ``p_fraud`` rounded and ``p_calibrated``, interpolated between the scores that the model knows."""
    rounded = scored.withColumn("p_fraud", F.round("p_fraud", PLACES))
    if model is None:
        return rounded.withColumn("p_calibrated", F.lit(None).cast("double"))
    return model.transform(rounded)
