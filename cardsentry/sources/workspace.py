"""Where jobs keep the tables, checkpoints and models they write.

Everything goes under the shared folder named by the session's
``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses), so it
is reachable from every executor and survives the loss of any one of them.
The library never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    When the session names none, a folder under the session's SQL warehouse
    (``spark.sql.warehouse.dir``, shared storage on a cluster) is used and
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    active = spark.sparkContext.getCheckpointDir()
    if not configured and not active:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach "
                "(for example an object-store or HDFS path) before running jobs that write tables"
            )
        configured = f"{warehouse.rstrip('/')}/_cardsentry_checkpoints"
    if configured and not active:
        # Named on the session only: hand the same folder to DataFrame.checkpoint.
        spark.sparkContext.setCheckpointDir(configured)
    return (configured or active).rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder of its own for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cardsentry/{job}/{run_id or uuid.uuid4().hex}"
