"""Running per-loan payment lateness over instalment payments read as a stream.

A streaming aggregation keeps each loan's payment count, late count, worst
delay and amount paid in the checkpointed state store; every micro-batch
emits the loans it changed (update mode) into a change table.  No watermark
is set, so rows arriving late are never dropped, and repeated rows count
each time: once all files are processed the current table equals the batch
``instalment_lateness`` result.  Restarts resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.streaming.changes import arrivals, current, source_path, stream_locations, write_version


def lateness_state(payments: DataFrame) -> DataFrame:
    due, paid = F.col("DAYS_INSTALMENT"), F.col("DAYS_ENTRY_PAYMENT")
    both = due.isNotNull() & paid.isNotNull()
    return payments.groupBy("SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(both & (paid > due)).alias("late_payments"),
        F.max(F.when(both, paid - due)).cast("double").alias("max_days_late"),
        F.sum("AMT_PAYMENT").alias("amount_paid"),
    )


def run_lateness_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int | None = 1, timeout: float | None = None) -> None:
    """Process every file available under ``source`` and stop."""
    payments = arrivals(spark, "installments_payments", source, files_per_batch)
    query = (
        lateness_state(payments).writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_version(batch, table, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout)


def lateness_table(spark: SparkSession, table: str) -> DataFrame:
    latest = current(spark, table, "SK_ID_PREV")
    return latest.select(
        "SK_ID_PREV", "payments", "late_payments",
        (F.col("late_payments") / F.col("payments")).alias("late_share"), "max_days_late",
        F.coalesce(F.col("amount_paid"), F.lit(0.0)).alias("amount_paid"),
    )


def stream_instalment_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = source_path(tables_dir, "installments_payments")
    table, checkpoint = stream_locations(spark, "instalment_lateness", source)
    run_lateness_stream(spark, source, table, checkpoint, files_per_batch=None)
    return lateness_table(spark, table)
