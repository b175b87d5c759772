"""Watching the model: how far live features moved from training, and what each alarm threshold would catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.scoring import CLEANED_TEST_WALK_SQL
from cardsentry.schemas import FEATURES, LABEL

BINS = 10
LEAST_SHARE = 0.0001
SLICES = 200


def _value_counts(training: DataFrame, live: DataFrame) -> DataFrame:
    """How often each value of each feature occurs on either side; null and NaN are left out."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])).alias("v")
    sides = training.select(pairs, F.lit(1).alias("t"), F.lit(0).alias("l")).unionByName(live.select(pairs, F.lit(0).alias("t"), F.lit(1).alias("l")))
    usable = sides.where("v.value IS NOT NULL AND NOT isnan(v.value)")
    return usable.groupBy("v.feature", "v.value").agg(F.sum("t").alias("t"), F.sum("l").alias("l"))


def _below(points: str) -> Column:
    return F.size(F.filter(points, lambda p: p < F.col("value")))


def _cut_points(counts: DataFrame) -> DataFrame:
    """One row per feature: number, smallest and largest of its training values, and the values that end each tenth of them.

    Ranks are exact. Values are dealt into slices by approximate quantiles and
    ranked inside their slice, so no task sorts a whole feature.
    """
    trained = counts.where("t > 0")
    slices = trained.groupBy("feature").agg(F.percentile_approx("value", [i / SLICES for i in range(1, SLICES)], 10_000).alias("ends"))
    sliced = trained.join(F.broadcast(slices), "feature").select("feature", "value", "t", _below("ends").alias("slice"))
    in_order = Window.partitionBy("feature").orderBy("slice")
    before = sliced.groupBy("feature", "slice").agg(F.sum("t").alias("n")).select(
        "feature", "slice", (F.sum("n").over(in_order) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("feature")).alias("n")
    )
    rank = F.col("before") + F.sum("t").over(Window.partitionBy("feature", "slice").orderBy("value"))
    ranked = sliced.join(F.broadcast(before), ["feature", "slice"]).withColumn("rank", rank)
    cut = lambda k: F.min(F.when(F.col("rank") * BINS >= F.col("n") * k, F.col("value")))
    return ranked.groupBy("feature").agg(
        F.first("n").alias("train_values"), F.min("value").alias("low"), F.max("value").alias("high"),
        F.array(*[cut(k) for k in range(1, BINS)]).alias("cuts"),
    )


def feature_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """Per model feature: values on both sides, share of live ones outside the training range, population stability index."""
    counts = _value_counts(training, live)
    placed = counts.join(F.broadcast(_cut_points(counts)), "feature", "left").withColumn("bin", _below("cuts"))
    outside = F.when((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")), F.col("l")).otherwise(0)
    bins = placed.groupBy("feature", "bin").agg(F.sum("t").alias("t"), F.sum("l").alias("l"), F.sum(outside).alias("outside"))
    whole = Window.partitionBy("feature")
    share = lambda side: F.greatest(F.col(side) / F.sum(side).over(whole), F.lit(LEAST_SHARE))
    both = (F.sum("t").over(whole) > 0) & (F.sum("l").over(whole) > 0)
    shares = bins.withColumns({"a": F.when(both, share("t")), "b": F.when(both, share("l"))})
    found = shares.groupBy("feature").agg(
        F.sum("t").alias("train_values"), F.sum("l").alias("live_values"),
        F.when(F.count("a") > 0, F.sum("outside") / F.sum("l")).alias("outside_share"),
        F.sum((F.col("b") - F.col("a")) * F.log(F.col("b") / F.col("a"))).alias("psi"),
    )
    features = training.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    return features.join(found, "feature", "left").fillna(0, ["train_values", "live_values"])


def threshold_curve(predictions: DataFrame) -> DataFrame:
    """Precision and recall at alarm thresholds of 1 to 99 percent, from rows with ``p_fraud`` and the true label."""
    percent = F.floor(F.col("p_fraud") * 100)
    over = lambda t: (F.col("p_fraud") > t / 100).cast("int")
    passed = F.greatest(F.lit(0), F.least(F.lit(99), percent - 1 + over(percent) + over(percent + 1)))  # thresholds below p_fraud
    levels = predictions.groupBy(passed.cast("int").alias("passed")).agg(F.count("*").alias("n"), F.sum(F.col(LABEL).cast("long")).alias("fraud"))
    steps = levels.select(F.explode(F.sequence(F.lit(0), "passed")).alias("threshold_pct"), "n", "fraud")
    found = steps.groupBy("threshold_pct").agg(F.sum("n").alias("flagged"), F.sum("fraud").alias("caught"))
    every = predictions.sparkSession.range(100).select(F.col("id").cast("int").alias("threshold_pct"))
    curve = every.join(found, "threshold_pct", "left").fillna(0, ["flagged", "caught"])
    all_fraud = F.max("caught").over(Window.partitionBy(F.lit(0)))  # step 0 counts every row
    ratio = lambda whole: F.when(whole > 0, F.col("caught") / whole)
    return curve.select("threshold_pct", "flagged", "caught", ratio(F.col("flagged")).alias("precision"), ratio(all_fraud).alias("recall")).where("threshold_pct > 0")


def _values_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{f}' AS feature, {f}::DOUBLE AS v FROM {table} WHERE {f} IS NOT NULL AND NOT isnan({f}::DOUBLE)" for f in FEATURES
    )


FEATURE_DRIFT_SQL = f"""
WITH t AS ({_values_sql("fraud_train")}), l AS ({_values_sql("source_txns")}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY v) AS i, count(*) OVER (PARTITION BY feature) AS n FROM t),
cuts AS (SELECT feature, list(v) AS cuts FROM ranked, range(1, 10) g(k) WHERE i = (k * n + 9) // 10 GROUP BY feature),
ends AS (SELECT feature, min(v) AS low, max(v) AS high, count(*) AS n FROM t GROUP BY feature),
binned AS (
  SELECT feature, len(list_filter(cuts, lambda c: c < v)) AS bin, sum(side) AS live, sum(1 - side) AS train
  FROM (SELECT *, 0 AS side FROM t UNION ALL SELECT *, 1 FROM l) JOIN cuts USING (feature) GROUP BY ALL
),
shares AS (
  SELECT feature, greatest(live / sum(live) OVER w, 0.0001) AS b, greatest(train / sum(train) OVER w, 0.0001) AS a
  FROM binned WINDOW w AS (PARTITION BY feature)
)
SELECT feature, ends.n AS train_values, x.n AS live_values, x.outside / x.n AS outside_share, psi
FROM ends JOIN (SELECT feature, count(*) AS n, count(*) FILTER (v < low OR v > high) AS outside FROM l JOIN ends USING (feature) GROUP BY feature) x USING (feature)
JOIN (SELECT feature, sum((b - a) * ln(b / a)) AS psi FROM shares GROUP BY feature) USING (feature)
"""

FRAUD_THRESHOLD_CURVE_SQL = CLEANED_TEST_WALK_SQL + """
SELECT k::INT AS threshold_pct, count(*) FILTER (p_fraud > k / 100) AS flagged,
       count(*) FILTER (p_fraud > k / 100 AND is_fraud = 1) AS caught,
       caught / nullif(flagged, 0) AS precision, caught / nullif(count(*) FILTER (is_fraud = 1), 0) AS recall
FROM range(1, 100) g(k), (SELECT p.p_fraud, c.is_fraud FROM cand c JOIN prob p USING (rid)) GROUP BY k
"""
