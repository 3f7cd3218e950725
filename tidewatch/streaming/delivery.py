"""Deliver stored alarms and track reviewer verdicts."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.functions.text import render_template
from tidewatch.operators.alarms import ALARM_MESSAGE, NOT_SENT
from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.operators.verdicts import VERDICT_TYPE, validate_verdicts, verdict
from tidewatch.sources.exports import rejected
from tidewatch.sources.folders import AppendTable, KeyedTable
from tidewatch.sources.tables import SCHEMAS
from tidewatch.streaming.job import Sink, StreamJob, cached

log = logging.getLogger(__name__)

SENT = 1
RETRY_DELAYS = (1.0, 10.0)


def _merge(changes: DataFrame) -> DataFrame:
    return changes.groupBy("alarm_id").agg(
        F.max("alarm").alias("alarm"), F.max("verdict").alias("verdict")
    )


class AlarmDelivery(StreamJob):
    """Send each unsent alarm once, mark it as sent, and record whether reviewers confirmed it as a real problem.

    The input is the union by name of an alarm stream and a verdict stream, in any order. The ``sender`` receives
    the ``alarm_id`` and ``message`` of each batch's unsent alarms; by default they are written to ``messages``.
    A failed send is retried after each delay in ``pauses`` (seconds). Once retries are exhausted, the batch fails and
    is replayed on restart. Alarms are persisted only after delivery, so an undelivered alarm is never marked as sent.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        sender: Sink | None = None,
        pauses: Sequence[float] = RETRY_DELAYS,
    ):
        super().__init__(spark, output)
        self._alarm = StructType.fromDDL(SCHEMAS["stored_alarms"])
        schema = f"alarm_id bigint, alarm {self._alarm.simpleString()}, verdict {VERDICT_TYPE}"
        self.alarms = KeyedTable(spark, self.output / "alarms", schema, _merge)
        self.messages = AppendTable(
            spark, self.output / "messages", "alarm_id bigint, message string"
        )
        self.rejected = self.reject_table(SCHEMAS["alarm_verdicts"])
        self._sender = sender or self.messages
        self._pauses = pauses

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            alarms_df = batch_df.filter(F.col("verdict_id").isNull())
            verdicts_df = validate_verdicts(
                batch_df.filter(F.col("verdict_id").isNotNull())
            )
            self.rejected.write(rejected(verdicts_df), batch_id)

            unsent_df = alarms_df.filter(F.col("has_sent") == NOT_SENT)
            existing_df = self.alarms.read(
                before=batch_id, keys=prepare_lookup_table(unsent_df.select("alarm_id"))
            )
            new_df = unsent_df.join(
                existing_df.filter(F.col("alarm").isNotNull()), "alarm_id", "left_anti"
            )
            self._send(
                new_df.groupBy("alarm_id").agg(
                    F.max(render_template(ALARM_MESSAGE)).alias("message")
                ),
                batch_id,
            )

            sent_df = alarms_df.replace(NOT_SENT, SENT, "has_sent")
            updates_df = sent_df.select(
                "alarm_id", F.struct(*self._alarm.names).alias("alarm")
            )
            valid_df = verdicts_df.filter(F.col("reason").isNull()).select(
                "alarm_id", verdict().alias("verdict")
            )
            self.alarms.upsert(
                _merge(updates_df.unionByName(valid_df, allowMissingColumns=True)),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return alarms with current ``has_sent`` and ``is_problem``, and the effective verdict's ``judged_at``."""
        is_problem = F.coalesce("verdict.is_problem", "is_problem")
        df = (
            self.alarms.read()
            .filter(F.col("alarm").isNotNull())
            .select("alarm.*", "verdict")
        )
        return df.withColumns(
            {"is_problem": is_problem, "judged_at": F.col("verdict.arrived_at")}
        ).drop("verdict")

    def _send(self, messages_df: DataFrame, batch_id: int) -> None:
        for delay in self._pauses:
            try:
                return self._sender.write(messages_df, batch_id)
            except Exception as error:
                log.warning(
                    "Sending batch %d failed and is tried again in %g s: %s",
                    batch_id,
                    delay,
                    error,
                )
                time.sleep(delay)
        return self._sender.write(messages_df, batch_id)
