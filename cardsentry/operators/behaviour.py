"""A fraud model on how a payment departs from what is usual.

Five features describe a payment: its amount, how unusual that amount is in its
merchant category, how far the merchant is from the cardholder's home, and the
time of day as a point on a circle. What is usual comes from the training
history's genuine payments alone, so a payment is scored from itself and the
saved model, never from later payments or from labels of the rows scored.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.columns import category_key
from cardsentry.operators import model as fit
from cardsentry.operators.training import sample_rows, sampling_fraction
from cardsentry.operators.travel import great_circle_km
from cardsentry.schemas import EVENT_TIME, LABEL

BEHAVIOUR_FEATURES = ("log_amt", "unusual_amt", "km_from_home", "day_x", "day_y")
GENUINE_PER_FRAUD = 20


def _log_amount():
    return F.log1p(F.greatest(F.least(F.col("amt"), F.lit(1e12)), F.lit(0.0)))


def usual_amounts(history: DataFrame) -> DataFrame:
    """Mean and spread of the log amount of genuine payments by category; the row without a category describes all."""
    genuine = history.where(F.col(LABEL) == 0).select(category_key().alias("kind"), _log_amount().alias("log_amt"))
    return genuine.rollup("kind").agg(
        F.grouping("kind").alias("all"), F.avg("log_amt").alias("usual"), F.stddev_pop("log_amt").alias("spread")
    ).where("all = 1 OR kind IS NOT NULL").drop("all")


def with_behaviour(payments: DataFrame, usual: DataFrame) -> DataFrame:
    """``payments`` with the five features; an unknown or missing category counts as payments of any kind.

    A place that isn't on the globe counts as home.
    """
    overall = usual.where("kind IS NULL").first()
    hours = (F.hour(EVENT_TIME) + F.minute(EVENT_TIME) / 60) * (math.pi / 12)
    spread = F.greatest(F.coalesce("spread", F.lit(overall.spread)), F.lit(0.1))
    rows = payments.withColumn("kind", category_key()).join(usual.where("kind IS NOT NULL"), "kind", "left")
    return rows.withColumns({
        "log_amt": _log_amount(),
        "unusual_amt": (_log_amount() - F.coalesce("usual", F.lit(overall.usual))) / spread,
        "km_from_home": F.nanvl(great_circle_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long")), F.lit(0.0)),
        "day_x": F.coalesce(F.cos(hours), F.lit(0.0)),
        "day_y": F.coalesce(F.sin(hours), F.lit(0.0)),
    }).drop("kind", "usual", "spread")


def training_sample(history: DataFrame, seed: int = 42) -> DataFrame:
    """Every fraud row and about twenty genuine ones for each; ``ValueError`` if a class is missing."""
    fraud, genuine, fraction = sampling_fraction(history)
    if not fraud or not genuine:
        raise ValueError(f"cannot train the behaviour model: {fraud} fraud and {genuine} genuine payments in the history")
    return history.where(F.col(LABEL) == 1).unionByName(sample_rows(history.where(F.col(LABEL) == 0), fraction * GENUINE_PER_FRAUD, seed))


def train_behaviour(sample: DataFrame, usual: DataFrame) -> PipelineModel:
    """The forest on the five features of labelled payments."""
    return fit.train(with_behaviour(sample, usual), BEHAVIOUR_FEATURES, maxDepth=7)


def score_behaviour(payments: DataFrame, usual: DataFrame, model: PipelineModel) -> DataFrame:
    """``payments`` with their features and the model's score ``p_fraud``."""
    return fit.predict(with_behaviour(payments, usual), model)


def average_precision(predictions: DataFrame) -> float | None:
    """Mean, over the fraud rows, of the fraud share among all rows that score at least as high; None without fraud.

    Scores are taken to four digits, so the running sums go over 10,001 levels at most.
    """
    levels = predictions.groupBy(F.round("p_fraud", 4).alias("level")).agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("fraud"))
    down = Window.partitionBy(F.lit(0)).orderBy(F.desc("level"))
    shares = levels.select("fraud", (F.sum("fraud").over(down) / F.sum("n").over(down)).alias("share"))
    return shares.agg(F.try_divide(F.sum(F.col("fraud") * F.col("share")), F.sum("fraud"))).first()[0]
