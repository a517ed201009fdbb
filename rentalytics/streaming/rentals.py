"""Merge delay-export loads by rental as a stream.

Each micro-batch is reduced to the latest version of every rental in it and
appended under its ``batch_id``. No state is kept between batches: readers fold
the versions of a rental together, so neither the order in which loads arrive nor
a load that comes twice changes the result. Nor does a batch that is replayed after a
failure, which is appended again.

Readers of the versions table get:

* :func:`current_state`: one row per rental, its latest version (the upsert
  result), independent of the order in which loads were merged;
* :func:`delay_figures`: the headline delay figures over that state, where a
  revision replaces the rental's earlier figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import DELAY, count_where, is_conflict, is_consecutive, is_late, normalized_text, pct
from ..operators.current import dealt_by
from ..sources.landing import append_batch
from ..sources.tables import RENTALS_SCHEMA

COLUMNS = [f.name for f in RENTALS_SCHEMA.fields]
VERSIONS_SCHEMA = "batch_id bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in RENTALS_SCHEMA.fields)


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per rental, the row with the greatest ``loaded_at``."""
    values = [c for c in COLUMNS if c != "rental_id"]
    return (dealt_by(rows, "rental_id").groupBy("rental_id")
                .agg(F.max_by(F.struct(*values), F.col("loaded_at")).alias("_v"))
                .select("rental_id", *[F.col(f"_v.{c}").alias(c) for c in values]))


def start_rental_versions(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(latest_versions(batch), table_dir, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(VERSIONS_SCHEMA).parquet(table_dir)


def current_state(versions: DataFrame) -> DataFrame:
    """Latest version per rental; checkin_type normalised, other columns as read."""
    w = Window.partitionBy("rental_id").orderBy(F.col("loaded_at").desc(), F.col("batch_id").desc())
    latest = (dealt_by(versions, "rental_id").withColumn("_r", F.row_number().over(w))
                      .where(F.col("_r") == 1).drop("_r", "batch_id"))
    return latest.withColumn("checkin_type", normalized_text("checkin_type")).select(*COLUMNS)


def delay_figures(current: DataFrame) -> DataFrame:
    """Headline delay figures over current rentals."""
    late = is_late()
    agg = current.agg(
        F.count(F.lit(1)).alias("total_rentals"), count_where(late).alias("late_rentals"),
        F.avg(F.when(late, F.col(DELAY))).alias("mean_late_delay_min"),
        F.max(DELAY).alias("max_delay_min"),
        count_where(is_consecutive()).alias("consecutive_rentals"),
        count_where(is_conflict()).alias("conflicts"))
    return agg.select("total_rentals", "late_rentals",
                      pct(F.col("late_rentals"), F.col("total_rentals")).alias("late_pct"),
                      "mean_late_delay_min", "max_delay_min", "consecutive_rentals", "conflicts")
