"""Preparing labelled history for the forest: clean, quarantine, profile, balance.

Cleaning keeps the key, the seven features and the label, and drops a row with
a null or NaN in any of them; other columns (job, merchant...) never drop a
row. Every dropped row can be listed with its reason, so nothing disappears
silently. Balancing keeps every fraud row and a Bernoulli sample of the other
rows at ``fraud / non_fraud`` (capped at 1). The sample draw is a hash of the
seed and the row's content, so the balanced set is the same however the input
is partitioned, and no row needs to be shuffled to draw it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import DOUBLE_FEATURES, features_usable
from cardsentry.schemas import FEATURES, KEY, LABEL, TRAINING_COLUMNS

QUARANTINE_REASONS: tuple[str, ...] = ("null_label", "null_feature", "nan_feature")


def usable_row() -> Column:
    """True when the label and every feature are present and not NaN."""
    return F.col(LABEL).isNotNull() & features_usable(FEATURES)


def prepare_training(labelled: DataFrame) -> DataFrame:
    """Key, features and label of the rows the model can use; repeated rows stay repeated."""
    return labelled.where(usable_row()).select(*TRAINING_COLUMNS)


def quarantine_reason() -> Column:
    """First reason a labelled row is dropped by :func:`prepare_training`, or NULL if it is kept."""
    null_feature = None
    nan_feature = None
    for f in FEATURES:
        n = F.col(f).isNull()
        null_feature = n if null_feature is None else null_feature | n
        if f in DOUBLE_FEATURES:
            m = F.isnan(F.col(f))
            nan_feature = m if nan_feature is None else nan_feature | m
    return (
        F.when(F.col(LABEL).isNull(), F.lit("null_label"))
        .when(null_feature, F.lit("null_feature"))
        .when(F.coalesce(nan_feature, F.lit(False)), F.lit("nan_feature"))
    )


def quarantine_labelled(labelled: DataFrame, dataset: str) -> DataFrame:
    """Rows :func:`prepare_training` drops: dataset name, ``_c0``, key and reason."""
    reason = quarantine_reason()
    return labelled.where(~usable_row()).select(
        F.lit(dataset).alias("dataset"), F.col("_c0"), F.col(KEY), reason.alias("reason")
    )


def class_counts(cleaned: DataFrame, dataset: str | None = None) -> DataFrame:
    """Rows per label (repeats included); a class with no rows has no row."""
    keys = [F.lit(dataset).alias("dataset")] if dataset is not None else []
    return cleaned.groupBy(*keys, F.col(LABEL)).agg(F.count(F.lit(1)).alias("count"))


def class_ratio(cleaned: DataFrame) -> DataFrame:
    """One row: fraud count, non-fraud count and their quotient (NULL when there are no non-fraud rows).

    One pass with two conditional counts; Spark aggregates map-side first.
    """
    agg = cleaned.agg(
        F.count_if(F.col(LABEL) == 1).alias("fraud_count"),
        F.count_if(F.col(LABEL) == 0).alias("non_fraud_count"),
    )
    return agg.select(
        "fraud_count",
        "non_fraud_count",
        F.try_divide(F.col("fraud_count").cast("double"), F.col("non_fraud_count").cast("double")).alias("fraction"),
    )


def sampling_fraction(cleaned: DataFrame) -> tuple[int, int, float]:
    """(fraud, non-fraud, keep probability for non-fraud rows); one aggregation, one small row to the driver."""
    row = class_ratio(cleaned).first()
    fraud, non_fraud = int(row.fraud_count), int(row.non_fraud_count)
    fraction = 1.0 if non_fraud == 0 else min(1.0, fraud / non_fraud)
    return fraud, non_fraud, fraction


def sample_rows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: keep each row, copies too, independently with probability ``fraction``.

    The draw follows the partitioning, so write the sample before using it twice.
    """
    if fraction >= 1.0:
        return df
    return df.where(F.rand(seed) < F.lit(float(fraction)))


def balance(cleaned: DataFrame, seed: int = 42) -> DataFrame:
    """Every fraud row plus about as many non-fraud rows; rows with other labels are left out.

    When fraud is the majority every row is kept. One filter, no union and no shuffle.
    Each non-fraud row has a draw of its own; see :func:`stored_balance` for a set to use twice.
    """
    _, _, fraction = sampling_fraction(cleaned)
    keep_other = F.col(LABEL) == 0
    if fraction < 1.0:
        keep_other = keep_other & (F.rand(seed) < F.lit(float(fraction)))
    return cleaned.where((F.col(LABEL) == 1) | keep_other)


def stored_balance(cleaned: DataFrame, path: str, seed: int = 42) -> DataFrame:
    """The balanced set written to ``path`` and read back, so that fit and reports see the same rows."""
    balance(cleaned, seed).write.mode("overwrite").parquet(path)
    return cleaned.sparkSession.read.parquet(path)


def feature_vectors(cleaned: DataFrame) -> DataFrame:
    """Key, the seven features as ``array<double>`` in model order, and the label."""
    vec = F.array(*[F.col(f).cast("double") for f in FEATURES])
    return cleaned.select(F.col(KEY), vec.alias("features"), F.col(LABEL))


def preview(cleaned: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` cleaned rows, for a look at the data (a limit is the point here)."""
    return cleaned.limit(n)


# The cleaning and profiling queries restated in DuckDB SQL over the labelled tables.
_USABLE_SQL = """is_fraud IS NOT NULL
  AND amt IS NOT NULL AND NOT isnan(amt) AND lat IS NOT NULL AND NOT isnan(lat)
  AND long IS NOT NULL AND NOT isnan(long) AND city_pop IS NOT NULL AND unix_time IS NOT NULL
  AND merch_lat IS NOT NULL AND NOT isnan(merch_lat) AND merch_long IS NOT NULL AND NOT isnan(merch_long)"""

PREPARE_TRAINING_ROWS_SQL = f"""
SELECT trans_num, amt, lat, long, city_pop, unix_time, merch_lat, merch_long, is_fraud
FROM fraud_train WHERE {_USABLE_SQL}
"""

CLASS_COUNTS_SQL = f"""
SELECT 'train' AS dataset, is_fraud, CAST(count(*) AS BIGINT) AS count FROM fraud_train WHERE {_USABLE_SQL} GROUP BY 2
UNION ALL
SELECT 'test' AS dataset, is_fraud, CAST(count(*) AS BIGINT) AS count FROM fraud_test WHERE {_USABLE_SQL} GROUP BY 2
"""

CLASS_RATIO_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_count,
       CAST(count(*) FILTER (WHERE is_fraud = 0) AS BIGINT) AS non_fraud_count,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE)
         / CAST(nullif(count(*) FILTER (WHERE is_fraud = 0), 0) AS DOUBLE) AS fraction
FROM fraud_train WHERE {_USABLE_SQL}
"""

FEATURE_VECTORS_SQL = f"""
SELECT trans_num,
       [amt, lat, long, CAST(city_pop AS DOUBLE), CAST(unix_time AS DOUBLE), merch_lat, merch_long] AS features,
       is_fraud
FROM fraud_train WHERE {_USABLE_SQL}
"""

_QUARANTINE_REASON_SQL = """CASE
  WHEN is_fraud IS NULL THEN 'null_label'
  WHEN amt IS NULL OR lat IS NULL OR long IS NULL OR city_pop IS NULL OR unix_time IS NULL
       OR merch_lat IS NULL OR merch_long IS NULL THEN 'null_feature'
  ELSE 'nan_feature' END"""

QUARANTINE_LABELLED_ROWS_SQL = f"""
SELECT 'train' AS dataset, _c0, trans_num, {_QUARANTINE_REASON_SQL} AS reason FROM fraud_train WHERE NOT ({_USABLE_SQL})
UNION ALL
SELECT 'test' AS dataset, _c0, trans_num, {_QUARANTINE_REASON_SQL} AS reason FROM fraud_test WHERE NOT ({_USABLE_SQL})
"""
