"""Streaming jobs run to completion over the tables in a folder.

Each job reads its table as a file stream, writes to a file sink with a checkpoint in a new folder under
the shared checkpoint root, processes everything available, and returns the
final result computed from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import registry as R
from ..session import new_run_dir
from ..sources.tables import PRICE_REQUESTS_SCHEMA, RENTALS_SCHEMA, read_model_registry
from ..streaming import rentals as RS
from ..streaming import requests as QS


# A long backlog is worked off in batches of so many files.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A table as a file stream, be it one file or a folder of part files."""
    # A plain path to a single file is refused as a stream source; a pattern is not.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]"))


def _rental_versions(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    stream = table_stream(spark, tables_dir, "rentals", RENTALS_SCHEMA)
    RS.start_rental_versions(stream, f"{run}/versions", f"{run}/checkpoint").awaitTermination()
    return RS.read_versions(spark, f"{run}/versions")


def delay_overview_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.delay_figures(RS.current_state(_rental_versions(spark, tables_dir, "delay_overview_stream")))


DELAY_OVERVIEW_STREAM_SQL = """
WITH cur AS (
  SELECT * FROM rentals
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1
), r AS (SELECT delay_at_checkout_in_minutes AS delay, time_delta_with_previous_rental_in_minutes AS gap FROM cur)
SELECT count(*) AS total_rentals, count(*) FILTER (WHERE delay > 0) AS late_rentals,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0::DOUBLE * count(*) FILTER (WHERE delay > 0) / count(*) END AS late_pct,
       avg(delay) FILTER (WHERE delay > 0) AS mean_late_delay_min, max(delay) AS max_delay_min,
       count(gap) AS consecutive_rentals,
       count(*) FILTER (WHERE gap IS NOT NULL AND delay > 0 AND delay > gap) AS conflicts
FROM r
"""


def rentals_current_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all loads and write the current-state table: one row per rental."""
    current = RS.current_state(_rental_versions(spark, tables_dir, "rentals_current_state"))
    target = f"{new_run_dir(spark, 'rentals_current_state')}/current"
    current.write.parquet(target)
    return spark.read.schema(current.schema).parquet(target)


RENTALS_CURRENT_STATE_UPSERT_SQL = """
SELECT rental_id, car_id, NULLIF(lower(trim(checkin_type)), '') AS checkin_type, state,
       delay_at_checkout_in_minutes, previous_ended_rental_id, time_delta_with_previous_rental_in_minutes,
       source_file, loaded_at
FROM rentals
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1
"""


def request_retry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "request_retry_dedup")
    stream = table_stream(spark, tables_dir, "price_requests", PRICE_REQUESTS_SCHEMA)
    QS.start_receipts(stream, f"{run}/receipts", f"{run}/checkpoint").awaitTermination()
    return QS.retry_summary(QS.read_receipts(spark, f"{run}/receipts"))


REQUEST_RETRY_DEDUP_SQL = """
SELECT request_id, arg_min(client_name, received_at) AS client_name, arg_min(body, received_at) AS body,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS receipts
FROM price_requests GROUP BY request_id
"""


def price_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous pricing: the production package is read once when the stream
    starts; each call is priced once, for its first receipt."""
    _, package = R.fetch_production(read_model_registry(spark, tables_dir))
    run = new_run_dir(spark, "price_scoring_stream")
    stream = table_stream(spark, tables_dir, "price_requests", PRICE_REQUESTS_SCHEMA)
    QS.start_pricing(stream, package, f"{run}/priced", f"{run}/checkpoint").awaitTermination()
    if QS.read_if_exists(spark, f"{run}/priced") is None:  # no call has arrived
        return spark.createDataFrame([], QS.PRICED_SCHEMA)
    return QS.read_priced(spark, f"{run}/priced")
