"""Scoring of JSON price requests with a linear package.

Calls are keyed by ``request_id``; a client retry repeats the body, so the
first receipt stands for the call. Validation, scaling and prediction are
column expressions over the parsed body: the whole batch is a map over the
calls after one shuffle for the first receipt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json_vectors as J
from .registry import LinearPackage

DEFAULT_WIDTH = 56


def first_receipts(requests: DataFrame, key: str = "request_id",
                   received: str = "received_at") -> DataFrame:
    """One row per call: its earliest receipt (a per-key top-1 that Spark
    also applies map-side before the shuffle)."""
    w = Window.partitionBy(key).orderBy(F.col(received).asc())
    return (requests.withColumn("_receipt", F.row_number().over(w))
                    .where(F.col("_receipt") == 1).drop("_receipt"))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however many expressions use them.

    The optimiser copies the expression of a plain column into each of its uses, and
    does not do so for what a generator returns.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def parse_bodies(calls: DataFrame) -> DataFrame:
    """Add ``_v``, the parsed body. Of a name that an object repeats, the last value counts."""
    conf, key = calls.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(key)
    conf.set(key, "true")  # becomes part of the parsing expression when that is made
    try:
        return computed_once(calls, _v=J.parsed("body"))
    finally:
        conf.set(key, before)


def validate(calls: DataFrame, width: int | None = DEFAULT_WIDTH,
             model_available: bool | None = None) -> DataFrame:
    """Adds ``_v`` (parsed body), ``n_vectors`` and ``reject_reason``."""
    return parse_bodies(calls).select("*", J.n_vectors(F.col("_v")).alias("n_vectors"),
                                      J.reject_reason(F.col("_v"), width, model_available).alias("reject_reason"))


def valid_vectors(calls: DataFrame, width: int) -> DataFrame:
    """One row per vector of each valid call: the call's columns, ``vector_index`` and ``x``."""
    valid = validate(calls, width).where(F.col("reject_reason").isNull())
    return valid.select(*calls.columns, F.posexplode(J.vectors_as_doubles(F.col("_v"))).alias("vector_index", "x"))


def request_validation(calls: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    checked = validate(calls, width)
    return checked.select("request_id", "client_name", "received_at", "n_vectors", "reject_reason",
                          F.col("reject_reason").isNull().alias("valid"))


def rejects_summary(calls: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    checked = validate(calls, width)
    return (checked.groupBy("client_name",
                            F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("outcome"))
                   .agg(F.count(F.lit(1)).alias("calls"),
                        F.coalesce(F.sum("n_vectors"), F.lit(0)).cast("long").alias("vectors")))


def final_price(p):
    """``max(round(p, 2), 0)``; a null prediction stays null (never 0)."""
    return F.when(p.isNotNull(), F.greatest(F.round(p, 2), F.lit(0.0)))


def score_vectors(calls: DataFrame, package: LinearPackage | None) -> DataFrame:
    """Raw prediction per vector of each valid call, keyed by call and position."""
    if package is None:
        return calls.sparkSession.createDataFrame(
            [], "request_id bigint, vector_index int, prediction double")
    return valid_vectors(calls.select("request_id", "body"), package.width).select(
        "request_id", F.col("vector_index").cast("int"), package.predict(F.col("x")).alias("prediction"))


def priced_vectors(calls: DataFrame, package: LinearPackage | None) -> DataFrame:
    scored = score_vectors(calls, package)
    return scored.select("request_id", "vector_index", final_price(F.col("prediction")).alias("price"))


def price_calls(calls: DataFrame, package: LinearPackage | None) -> DataFrame:
    """Per call: n_vectors, final prices in input order (null when rejected)
    and the reject reason, including ``model_unavailable``."""
    width = package.width if package is not None else None
    checked = validate(calls, width, model_available=package is not None)
    if package is not None:
        prices = F.transform(J.vectors_as_doubles(F.col("_v")),
                             lambda x: final_price(package.predict(x)))
        prices = F.when(F.col("reject_reason").isNull(), prices)
    else:
        prices = F.lit(None).cast("array<double>")
    return checked.select("request_id", "received_at", "n_vectors", prices.alias("prices"),
                          "reject_reason")
