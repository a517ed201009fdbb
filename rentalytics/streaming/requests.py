"""Scoring calls as a stream: first receipts, retries, and continuous pricing.

A client retry repeats a call's ``request_id`` and body within ten minutes of
the first receipt. Files may arrive in any order, so nothing is dropped for being
late: each micro-batch is reduced to one row per call and appended, and readers
fold a call's rows together. Pricing looks up which of a batch's calls are priced
already, among the receipt dates that a retry can reach; a call whose first receipt
arrives after a retry is priced again for it, and readers take the earliest. A batch that is replayed after
a failure changes no result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import utc_date
from ..operators import scoring as S
from ..operators.registry import LinearPackage
from ..sources.landing import append_batch, read_if_exists

RECEIPTS_SCHEMA = ("batch_id bigint, request_id bigint, client_name string, body string, "
                   "first_received_at timestamp, last_received_at timestamp, receipts bigint")
PRICED_SCHEMA = ("request_id bigint, received_at timestamp, n_vectors int, prices array<double>, "
                 "reject_reason string")


def call_receipts(rows: DataFrame) -> DataFrame:
    """Per request id: earliest client and body, first and last receipt, number of receipts."""
    return rows.groupBy("request_id").agg(
        F.min_by("client_name", "received_at").alias("client_name"),
        F.min_by("body", "received_at").alias("body"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("receipts"))


def _start(stream: DataFrame, write, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_receipts(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append the calls of every micro-batch to ``sink_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(call_receipts(batch), sink_dir, batch_id)
    return _start(stream, write, checkpoint_dir, available_now)


def read_receipts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(RECEIPTS_SCHEMA).parquet(sink_dir)


def retry_summary(receipts: DataFrame) -> DataFrame:
    """Per call: client and body of the earliest receipt, first and last
    receipt times and the number of receipts. A replayed batch counts once."""
    return receipts.groupBy("request_id").agg(
        F.min_by("client_name", "first_received_at").alias("client_name"),
        F.min_by("body", "first_received_at").alias("body"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.aggregate(F.collect_set(F.struct("batch_id", "receipts")), F.lit(0).cast("long"),
                    lambda total, batch: total + batch["receipts"]).alias("receipts"))


def start_pricing(stream: DataFrame, package: LinearPackage | None, sink_dir: str,
                  checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Price each call, with the batch rules, for the first receipt of the batch that
    brings it, and append by receipt date unless it is priced for as early a receipt.

    The lookup of calls already priced reads only the receipt dates within a day
    of the batch's own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        calls = call_receipts(batch).select("request_id", F.col("first_received_at").alias("received_at"), "body")
        existing = read_if_exists(spark, sink_dir)
        if existing is not None:
            first, last = batch.agg(F.min(utc_date("received_at")), F.max(utc_date("received_at"))).first()
            if first is not None:
                day = timedelta(days=1)
                seen = existing.where(F.col("receipt_date").between(F.lit(first - day), F.lit(last + day)))
                seen = seen.select("request_id", F.col("received_at").alias("priced_at"))
                calls = calls.join(seen, (calls["request_id"] == seen["request_id"])
                                   & (seen["priced_at"] <= calls["received_at"]), "left_anti")
        priced = S.price_calls(calls, package).withColumn("receipt_date", utc_date("received_at"))
        priced.hint("rebalance", "receipt_date").write.mode("append").partitionBy("receipt_date").parquet(sink_dir)
    return _start(stream, write, checkpoint_dir, available_now)


def read_priced(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per call: that of its earliest receipt."""
    priced = spark.read.schema(PRICED_SCHEMA + ", receipt_date date").parquet(sink_dir).drop("receipt_date")
    order = F.struct(F.col("received_at").isNull(), "received_at")
    return priced.groupBy("request_id").agg(F.min_by(F.struct(*priced.columns), order).alias("call")).select("call.*")
