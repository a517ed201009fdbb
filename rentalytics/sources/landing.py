"""Landing jobs: raw deliveries to typed, validated tables.

A landing job normalises text, drops repeated rows, moves impossible rows to a
quarantine table with a reason, and appends only rows the table does not hold
yet, so running it again over the same input adds nothing. Nothing already
written is removed or rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import normalized_text, utc_date
from ..operators.current import dealt_by

def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is none or it holds no data file yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch under its id.

    A batch that is replayed after a failure is appended again, whole, since an earlier
    attempt may have left only some of its rows. Readers count equal rows of a batch once.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("append").partitionBy("batch_id").parquet(path))


def append_new(df: DataFrame, path: str, keys: Sequence[str],
               partition_by: Sequence[str] = ()) -> None:
    """Append the rows of ``df`` whose keys the table at ``path`` lacks.

    With a partition column among the keys, the anti join prunes the existing
    table to the partitions the batch touches (dynamic partition pruning)."""
    existing = read_if_exists(df.sparkSession, path)
    new = df if existing is None else df.join(existing.select(*keys), list(keys), "left_anti")
    if partition_by:
        # Each partition value gets as many writers as its rows need.
        new = new.hint("rebalance", *partition_by)
        new.write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        new.write.mode("append").parquet(path)


def _nan_free(df: DataFrame) -> list[Column]:
    return [F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields]


def rentals_reject_reason() -> Column:
    return (F.when(~F.coalesce(F.col("state").isin("ended", "canceled"), F.lit(False)),
                   F.lit("invalid_state"))
             .when(F.col("checkin_type").isNotNull() & ~F.col("checkin_type").isin("mobile", "connect"),
                   F.lit("invalid_checkin_type"))
             .when(F.col("time_delta_with_previous_rental_in_minutes") < 0, F.lit("negative_gap")))


def land_rentals(raw: DataFrame, table_dir: str) -> DataFrame:
    """Land delay-export rows into ``table_dir/rentals`` (partitioned by load
    date) and ``table_dir/quarantine``; returns the landed table."""
    typed = dealt_by(raw, "rental_id").select(*_nan_free(raw))
    typed = (typed.withColumn("checkin_type", normalized_text("checkin_type"))
                  .withColumn("state", normalized_text("state")))
    checked = typed.withColumn("reject_reason", rentals_reject_reason())
    keys = ["rental_id", "loaded_at", "load_date"]
    checked = checked.withColumn("load_date", utc_date("loaded_at"))
    accepted = checked.where(F.col("reject_reason").isNull()).drop("reject_reason") \
                      .dropDuplicates(["rental_id", "loaded_at"])
    rejected = checked.where(F.col("reject_reason").isNotNull()) \
                      .dropDuplicates(["rental_id", "loaded_at", "reject_reason"])
    append_new(accepted, f"{table_dir}/rentals", keys, ["load_date"])
    append_new(rejected, f"{table_dir}/quarantine", keys + ["reject_reason"])
    landed = raw.sparkSession.read.schema(raw.schema).parquet(f"{table_dir}/rentals")
    return landed.select(*raw.columns)


def listings_reject_reason() -> Column:
    return (F.when(F.col("mileage") < 0, F.lit("negative_mileage"))
             .when(F.col("engine_power") <= 0, F.lit("non_positive_engine_power"))
             .when(F.col("rental_price_per_day") <= 0, F.lit("non_positive_price")))


def land_listings(raw: DataFrame, table_dir: str) -> DataFrame:
    """Land pricing-file rows into ``table_dir/listings`` and
    ``table_dir/quarantine``: one row per row_id (rows equal in row_id are
    copies), values as read, nulls never rejected; returns the landed table."""
    checked = raw.dropDuplicates(["row_id"]).withColumn("reject_reason", listings_reject_reason())
    append_new(checked.where(F.col("reject_reason").isNull()).drop("reject_reason"),
               f"{table_dir}/listings", ["row_id"])
    append_new(checked.where(F.col("reject_reason").isNotNull()), f"{table_dir}/quarantine", ["row_id"])
    return raw.sparkSession.read.schema(raw.schema).parquet(f"{table_dir}/listings").select(*raw.columns)
