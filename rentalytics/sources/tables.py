"""Declared schemas of the five business tables and their Parquet readers.

Reading with a declared schema keeps every job independent of schema
inference, and selecting only the needed columns lets the Parquet scan prune
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RENTALS_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("checkin_type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("delay_at_checkout_in_minutes", T.DoubleType()),
    T.StructField("previous_ended_rental_id", T.LongType()),
    T.StructField("time_delta_with_previous_rental_in_minutes", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CAR_LISTINGS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("mileage", T.LongType()),
    T.StructField("engine_power", T.LongType()),
    T.StructField("fuel", T.StringType()),
    T.StructField("paint_color", T.StringType()),
    T.StructField("car_type", T.StringType()),
    T.StructField("private_parking_available", T.BooleanType()),
    T.StructField("has_gps", T.BooleanType()),
    T.StructField("has_air_conditioning", T.BooleanType()),
    T.StructField("automatic_car", T.BooleanType()),
    T.StructField("has_connect", T.BooleanType()),
    T.StructField("has_speed_regulator", T.BooleanType()),
    T.StructField("winter_tires", T.BooleanType()),
    T.StructField("rental_price_per_day", T.LongType()),
])

PRICE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

METRICS_TYPE = T.StructType([
    T.StructField("r2_train", T.DoubleType()),
    T.StructField("r2_test", T.DoubleType()),
    T.StructField("rmse_test", T.DoubleType()),
    T.StructField("mae_test", T.DoubleType()),
    T.StructField("mape_test", T.DoubleType()),
])

MODEL_REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("scale", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("hyperparameters", T.StringType()),
    T.StructField("metrics", METRICS_TYPE),
    T.StructField("created_at", T.TimestampType()),
])

BOOKINGS_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("listing_row_id", T.LongType()),
    T.StructField("checkin_type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("booked_at", T.TimestampType()),
    T.StructField("planned_start", T.TimestampType()),
    T.StructField("planned_end", T.TimestampType()),
    T.StructField("picked_up_at", T.TimestampType()),
    T.StructField("returned_at", T.TimestampType()),
    T.StructField("daily_price", T.LongType()),
])

SCHEMAS = {
    "rentals": RENTALS_SCHEMA,
    "car_listings": CAR_LISTINGS_SCHEMA,
    "price_requests": PRICE_REQUESTS_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
    "bookings": BOOKINGS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one business table from ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rentals")


def read_car_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_listings")


def read_price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_requests")


def read_model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_registry")


def read_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bookings")
