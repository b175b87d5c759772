"""Alert messages: one per scored transaction.

A fraud verdict asks the cardholder to cancel the payment; every other row,
including one without a verdict, gets a confirmation. Both name the
transaction by its short id ('#' plus the id up to its first hyphen). Rows
without an id get no message. The messages are written to an outbox table;
a separate sender drains it, so a slow or failing chat service never holds up
scoring and nothing is sent from the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import alert_message
from cardsentry.schemas import KEY, LABEL


def build_alerts(scored: DataFrame) -> DataFrame:
    """``trans_num, is_fraud, message`` for every scored row with an id; repeats give repeats."""
    return scored.where(F.col(KEY).isNotNull()).select(F.col(KEY), F.col(LABEL), alert_message(LABEL, KEY).alias("message"))


ALERT_MESSAGES_SQL = """
SELECT trans_num, is_fraud,
       CASE WHEN is_fraud = 1
            THEN '🔻 Please cancel this transaction #' || split_part(trans_num, '-', 1) || ' because it is fraud.'
            ELSE '🟢 Success: Transaction #' || split_part(trans_num, '-', 1) || ' is valid.' END AS message
FROM scored_txns
WHERE trans_num IS NOT NULL
"""


def deliver_alerts(outbox: DataFrame, send: Callable[[str], object]) -> None:
    """Hand every message of ``outbox`` to ``send`` (for example a chat-API client).

    Runs on the executors, partition by partition; the driver only waits.
    ``send`` is called once per message and must be safe to call again for the
    same message: a retried task resends its partition (at-least-once).
    """

    def send_partition(rows: Iterable) -> None:
        for row in rows:
            send(row["message"])

    outbox.select("message").where("message IS NOT NULL").foreachPartition(send_partition)
