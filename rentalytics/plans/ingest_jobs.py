"""Landing and file round-trip jobs for the raw deliveries.

Each job takes ``(spark, tables_dir)`` and writes into a new folder under the
shared checkpoint root; the ``*_to`` variants take the target folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.features import training_frame
from ..session import new_run_dir
from ..sources import landing
from ..sources.csv_io import read_csv, write_csv
from ..sources.tables import CAR_LISTINGS_SCHEMA, read_car_listings, read_rentals
from .feature_jobs import _LISTING_COLUMNS


def rentals_ingest_to(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    return landing.land_rentals(read_rentals(spark, tables_dir), table_dir)


def rentals_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rentals_ingest_to(spark, tables_dir, new_run_dir(spark, "rentals_ingest"))


RENTALS_INGEST_SQL = """
WITH n AS (
  SELECT rental_id, car_id, NULLIF(lower(trim(checkin_type)), '') AS checkin_type,
         NULLIF(lower(trim(state)), '') AS state,
         CASE WHEN isnan(delay_at_checkout_in_minutes) THEN NULL ELSE delay_at_checkout_in_minutes END
           AS delay_at_checkout_in_minutes,
         previous_ended_rental_id,
         CASE WHEN isnan(time_delta_with_previous_rental_in_minutes) THEN NULL
              ELSE time_delta_with_previous_rental_in_minutes END AS time_delta_with_previous_rental_in_minutes,
         source_file, loaded_at
  FROM rentals
)
SELECT DISTINCT ON (rental_id, loaded_at) * FROM n
WHERE coalesce(state IN ('ended', 'canceled'), false)
  AND (checkin_type IS NULL OR checkin_type IN ('mobile', 'connect'))
  AND NOT coalesce(time_delta_with_previous_rental_in_minutes < 0, false)
"""


def car_listings_ingest_to(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    return landing.land_listings(read_car_listings(spark, tables_dir), table_dir)


def car_listings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return car_listings_ingest_to(spark, tables_dir, new_run_dir(spark, "car_listings_ingest"))


CAR_LISTINGS_INGEST_SQL = """
SELECT DISTINCT * FROM car_listings
WHERE NOT coalesce(mileage < 0, false) AND NOT coalesce(engine_power <= 0, false)
  AND NOT coalesce(rental_price_per_day <= 0, false)
"""


def listings_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned listings written as CSV with a blank index header and Python-style
    booleans, then read back with the declared schema."""
    out_dir = out_dir or new_run_dir(spark, "listings_csv_roundtrip")
    # One task writes the file, but must not remove the repeated rows as well.
    frame = training_frame(read_car_listings(spark, tables_dir)).repartition(1)
    write_csv(frame, f"{out_dir}/listings", blank_first_header=True, python_booleans=True)
    return read_csv(spark, f"{out_dir}/listings", CAR_LISTINGS_SCHEMA)


LISTINGS_CSV_ROUNDTRIP_SQL = ("SELECT DISTINCT * FROM car_listings WHERE "
                              + " AND ".join(f"{c} IS NOT NULL" for c in _LISTING_COLUMNS))
