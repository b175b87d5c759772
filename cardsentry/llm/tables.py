"""Intermediate tables of a job, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.sources.workspace import job_dir


class Workspace:
    """Named intermediate tables of one run, under the cluster's shared checkpoint folder.

    A written table cuts the lineage: when an executor is lost, later steps
    read the table again instead of repeating the work behind it.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.path = job_dir(spark, job)
        self._written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return it read back."""
        self._written += 1
        path = f"{self.path}/{self._written}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
