"""Watching the scoring calls: rejects by client, drift of inputs, and prices of other models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import utc_date
from .features import CATEGORICAL_FEATURES
from .registry import LinearPackage
from .scoring import computed_once, valid_vectors, validate

MODELS_PER_PASS = 50


def client_reject_trend(calls: DataFrame, width: int) -> DataFrame:
    """Per client, UTC day and reject reason: the share of the day's calls, and of all earlier days' together.

    Calls are first counted by client, day and outcome, and only these counts are
    compared, so a client with most of the calls weighs no more than another.
    """
    daily = (validate(calls, width).groupBy("client_name", utc_date("received_at").alias("day"), "reject_reason")
             .agg(F.count(F.lit(1)).alias("n")))
    client = Window.partitionBy("client_name").orderBy(F.unix_date("day"))
    reason = Window.partitionBy("client_name", "reject_reason").orderBy("day")
    counted = daily.select(
        "client_name", "day", "reject_reason", F.sum("n").over(Window.partitionBy("client_name", "day")).alias("calls"),
        F.col("n").alias("rejects"),
        F.sum("n").over(client.rangeBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.coalesce(F.sum("n").over(reason.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier_rejects"))
    return counted.where(F.col("reject_reason").isNotNull()).select(
        "client_name", "day", "reject_reason", "calls", "rejects", (100.0 * F.col("rejects") / F.col("calls")).alias("reject_pct"),
        (100.0 * F.col("earlier_rejects") / F.col("earlier")).alias("earlier_pct"))


def challenger_prices(calls: DataFrame, production: LinearPackage | None, packages: Sequence[LinearPackage]) -> DataFrame:
    """Per challenger and client: how its prices differ from the production model's.

    Challengers are the other packages with the same features in the same order. Each
    body is parsed and each vector read once for ``MODELS_PER_PASS`` models, whose prices
    stand side by side in its row and are added up there.
    """
    schema = ("model_id bigint, client_name string, vectors bigint, production_mean double, challenger_mean double, "
              "mean_abs_change double, max_abs_change double")
    others = [p for p in packages if production and p.model_id != production.model_id and p.intercept is not None
              and p.feature_names == production.feature_names]
    if not others or production.intercept is None:
        return calls.sparkSession.createDataFrame([], schema)
    vectors = valid_vectors(calls.select("client_name", "body"), production.width)

    def compare(models: Sequence[LinearPackage]) -> DataFrame:
        prices = {f"p{i}": F.greatest(m.predict(F.col("x")), F.lit(0.0)) for i, m in enumerate([production, *models])}
        change = [F.abs(F.col(f"p{i}") - F.col("p0")) for i in range(1, len(prices))]
        per_client = computed_once(vectors, **prices).groupBy("client_name").agg(
            F.count(F.lit(1)).alias("vectors"), F.avg("p0").alias("production_mean"),
            F.array(*[F.struct(F.lit(m.model_id).cast("long").alias("model_id"), F.avg(f"p{i}").alias("challenger_mean"),
                               F.avg(c).alias("mean_abs_change"), F.max(c).alias("max_abs_change"))
                      for i, (m, c) in enumerate(zip(models, change), 1)]).alias("models"))
        return per_client.select("client_name", "vectors", "production_mean", F.inline("models")).select(
            *[part.split()[0] for part in schema.split(", ")])

    return reduce(DataFrame.unionByName, [compare(others[i:i + MODELS_PER_PASS]) for i in range(0, len(others), MODELS_PER_PASS)])


def listing_value(listings: DataFrame, feature: str) -> Column:
    """A listing's value of an encoded feature; null if it has no such column."""
    plain = {f.name for f in listings.schema.fields if isinstance(f.dataType, (T.NumericType, T.BooleanType))}
    if feature in plain:
        return F.col(feature).cast("double")
    source = next((c for c in CATEGORICAL_FEATURES if feature.startswith(f"{c}_") and c in listings.columns), None)
    return F.lit(None).cast("double") if source is None else \
        F.coalesce((F.col(source) == feature[len(source) + 1:]).cast("double"), F.lit(0.0))


def input_drift(calls: DataFrame, listings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per UTC month and feature: the mean over the vectors of valid calls against the mean over listings.

    ``shift`` is their difference in standard deviations of the listings, null for a
    feature that is the same everywhere. Both sides are one row of sums per task and month.
    """
    vectors = valid_vectors(calls.select(F.trunc(utc_date("received_at"), "month").alias("month"), "body"), len(features))
    months = vectors.groupBy("month").agg(
        F.count(F.lit(1)).alias("vectors"), F.array(*[F.avg(F.col("x")[i]) for i in range(len(features))]).alias("means"))
    values = {name: listing_value(listings, name) for name in features}
    usual = listings.agg(F.array(*[
        F.struct(F.lit(name).alias("feature_name"), F.avg(v).alias("listings_mean"), F.stddev_pop(v).alias("spread"))
        for name, v in ((name, values[name]) for name in features)]).alias("usual"))
    return (months.crossJoin(F.broadcast(usual))  # one row
            .select("month", "vectors", "means", F.posexplode("usual").alias("position", "of"))
            .select("month", "of.feature_name", "vectors", F.get("means", F.col("position")).alias("calls_mean"),
                    "of.listings_mean", "of.spread")
            .select("month", "feature_name", "vectors", "calls_mean", "listings_mean", F.when(
                F.col("spread") != 0, (F.col("calls_mean") - F.col("listings_mean")) / F.col("spread")).alias("shift")))
