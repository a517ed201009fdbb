"""Jobs over raw bookings: the delay export, the next customer, minimum gaps and agreed prices.

Each job takes ``(spark, tables_dir)``. Reference SQL (DuckDB dialect over views
named like the tables) sits beside the jobs it describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import agreed_prices as A
from ..operators import bookings as B
from ..operators.features import CATEGORICAL_FEATURES, FLAG_FEATURES, LABEL
from ..operators.registry import LinearPackage, fetch_production
from ..session import stored
from ..sources.tables import CAR_LISTINGS_SCHEMA, read_bookings, read_car_listings, read_model_registry


def _production(spark: SparkSession, tables_dir: str) -> LinearPackage | None:
    return fetch_production(read_model_registry(spark, tables_dir))[1]


def delay_export_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the delay export from raw bookings, write it as a table and return that."""
    return stored(B.delay_export(read_bookings(spark, tables_dir)), "delay-export")


# Every booking with the car's ended booking before it, found by comparing all of the car's.
_PREVIOUS_SQL = """
WITH pairs AS (
  SELECT b.*, p.booking_id AS prev_id, p.returned_at AS prev_returned, epoch(b.planned_start - p.planned_end) / 60 AS gap
  FROM bookings b LEFT JOIN bookings p ON p.listing_row_id = b.listing_row_id AND p.booking_id <> b.booking_id
    AND p.state = 'ended' AND p.planned_end <= b.planned_start
  QUALIFY row_number() OVER (PARTITION BY b.booking_id ORDER BY p.planned_end DESC NULLS LAST, p.booking_id DESC) = 1
)
"""

DELAY_EXPORT_BUILD_SQL = _PREVIOUS_SQL + """
SELECT booking_id AS rental_id, listing_row_id AS car_id, nullif(lower(trim(checkin_type, ' ')), '') AS checkin_type, state,
       CASE WHEN state = 'ended' THEN epoch(returned_at - planned_end) / 60 END AS delay_at_checkout_in_minutes,
       CASE WHEN gap <= 720 THEN prev_id END AS previous_ended_rental_id,
       CASE WHEN gap <= 720 THEN gap END AS time_delta_with_previous_rental_in_minutes
FROM pairs
"""


def next_customer_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late returns do to the next customer."""
    return B.next_customer_impact(read_bookings(spark, tables_dir))


NEXT_CUSTOMER_IMPACT_SQL = _PREVIOUS_SQL + """
, o AS (
  SELECT *, epoch(prev_returned - planned_start) / 60 AS overrun, epoch(picked_up_at - planned_start) / 60 AS wait
  FROM pairs WHERE gap <= 720 AND prev_returned IS NOT NULL
)
SELECT CASE WHEN overrun <= 0 THEN -1 WHEN overrun < 30 THEN 0 WHEN overrun < 60 THEN 30 WHEN overrun < 120 THEN 60
            WHEN overrun < 180 THEN 120 WHEN overrun < 240 THEN 180 WHEN overrun < 360 THEN 240 WHEN overrun < 480 THEN 360
            WHEN overrun < 720 THEN 480 ELSE 720 END AS overrun_from_min,
       count(*) AS next_bookings, count(*) FILTER (WHERE state = 'canceled') AS canceled,
       100.0::DOUBLE * count(*) FILTER (WHERE state = 'canceled') / count(*) AS canceled_pct,
       avg(CASE WHEN wait < 0 THEN 0 ELSE wait END) FILTER (WHERE state = 'ended') AS mean_wait_min
FROM o GROUP BY overrun_from_min
"""


def minimum_gap_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue that each minimum gap would really cost, and the late handovers that stay."""
    return B.minimum_gap_replay(read_bookings(spark, tables_dir))


def listing_price_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production model's price for every listed car next to the listed one."""
    return A.listing_price_review(read_car_listings(spark, tables_dir), _production(spark, tables_dir))


_OTHER_COLUMNS = [f.name for f in CAR_LISTINGS_SCHEMA if f.name != LABEL]
_NOTHING_MISSING = " AND ".join(f"{c} IS NOT NULL" for c in _OTHER_COLUMNS)
_NUMBERS = " ".join(f"WHEN name = '{c}' THEN l.{c}::DOUBLE" for c in ("mileage", "engine_power", *FLAG_FEATURES))
_LEVELS = " ".join(f"WHEN starts_with(name, '{c}_') THEN (name = '{c}_' || l.{c})::INT::DOUBLE" for c in CATEGORICAL_FEATURES)

# The production model's unrounded price ``p`` of each listing without missing values.
_MODEL_PRICES_SQL = f"""
WITH listings AS (SELECT DISTINCT * FROM car_listings),
latest AS (SELECT * FROM model_registry WHERE stage = 'production' ORDER BY created_at DESC, model_id DESC LIMIT 1),
model AS (
  SELECT * FROM latest WHERE intercept IS NOT NULL AND len(coefficients) = len(feature_names)
    AND len(center) = len(feature_names) AND len(scale) = len(feature_names)
), features AS (
  SELECT intercept, unnest(feature_names) AS name, unnest(coefficients) AS w, unnest(center) AS m, unnest(scale) AS s FROM model
), prices AS (
  SELECT l.row_id, any_value(intercept)
         + sum(w * (CASE WHEN name = 'row_id' THEN m {_NUMBERS} {_LEVELS} END - m) / s) AS p
  FROM listings l CROSS JOIN features WHERE {_NOTHING_MISSING} GROUP BY l.row_id
)
"""

LISTING_PRICE_REVIEW_SQL = _MODEL_PRICES_SQL + f"""
SELECT row_id, {LABEL} AS listed_price, CASE WHEN p IS NOT NULL THEN greatest(round(p, 2), 0) END AS suggested_price,
       {LABEL} - CASE WHEN p IS NOT NULL THEN greatest(round(p, 2), 0) END AS difference,
       CASE WHEN NOT EXISTS (FROM model) THEN 'model_unavailable' WHEN NOT ({_NOTHING_MISSING}) THEN 'missing_value' END AS problem
FROM listings LEFT JOIN prices USING (row_id)
"""


def price_model_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far customers' prices have moved from the production model's, month by month."""
    return A.price_model_decay(read_bookings(spark, tables_dir), read_car_listings(spark, tables_dir),
                               _production(spark, tables_dir))


PRICE_MODEL_DECAY_SQL = _MODEL_PRICES_SQL + """
, b AS (SELECT CAST(date_trunc('month', booked_at) AS DATE) AS month, daily_price AS y, p
        FROM bookings JOIN prices ON listing_row_id = row_id)
SELECT month, count(*) AS bookings, avg(y) AS agreed_mean, avg(y - p) AS bias, sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p)) AS mae, 100 * avg(abs(y - p) / greatest(abs(y), 2.22e-16)) AS mape
FROM b GROUP BY month
"""


def seasonal_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of held-out bookings from a model that knows the month of booking."""
    return A.seasonal_prices(read_bookings(spark, tables_dir), read_car_listings(spark, tables_dir))
