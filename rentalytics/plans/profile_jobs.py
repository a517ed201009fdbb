"""Profiling jobs over the raw rentals and car-listings tables.

Each job takes ``(spark, tables_dir)``. Reference SQL (DuckDB dialect over
views named like the tables) sits beside the jobs it describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DELAY
from ..operators import profiling as P
from ..operators.quantiles import approx_rank_accuracy
from ..sources.tables import read_car_listings, read_rentals
from .delay_jobs import CURRENT_RENTALS_SQL, current_view

LISTING_NUMERIC = ["row_id", "mileage", "engine_power", "rental_price_per_day"]
RENTAL_NUMERIC = ["rental_id", "car_id", "delay_at_checkout_in_minutes",
                  "previous_ended_rental_id", "time_delta_with_previous_rental_in_minutes"]
PRICE = "rental_price_per_day"


def _profile_sql(table: str, columns: list[tuple[str, str, str]]) -> str:
    parts = [f"SELECT '{c}' AS column_name, {i} AS position, '{t}' AS data_type, '{k}' AS type_class, "
             f"count({c}) AS non_null, count(*) AS n_rows FROM {table}"
             for i, (c, t, k) in enumerate(columns)]
    return "SELECT column_name, CAST(position AS INTEGER) AS position, data_type, type_class, " \
           "non_null, n_rows FROM (" + " UNION ALL ".join(parts) + ")"


def _missing_sql(table: str, columns: list[str], nan_columns: tuple[str, ...] = ()) -> str:
    def miss(c):
        return f"({c} IS NULL OR isnan({c}))" if c in nan_columns else f"{c} IS NULL"
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {miss(c)}) AS missing, "
             f"count(*) AS n FROM {table}" for c in columns]
    return ("SELECT column_name, missing, round(100.0::DOUBLE * missing / n, 2) AS missing_pct FROM ("
            + " UNION ALL ".join(parts) + ") WHERE missing > 0")


def _describe_sql(table: str, columns: list[str]) -> str:
    parts = [f"SELECT {i} AS pos, '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
             f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
             f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
             f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM {table}"
             for i, c in enumerate(columns)]
    return ("SELECT column_name, count, mean, std, min, q25, q50, q75, max FROM ("
            + " UNION ALL ".join(parts) + ") ORDER BY pos")


_RENTAL_TYPES = [("rental_id", "bigint", "numeric"), ("car_id", "bigint", "numeric"),
                 ("checkin_type", "string", "categorical"), ("state", "string", "categorical"),
                 ("delay_at_checkout_in_minutes", "double", "numeric"),
                 ("previous_ended_rental_id", "bigint", "numeric"),
                 ("time_delta_with_previous_rental_in_minutes", "double", "numeric"),
                 ("source_file", "string", "categorical"), ("loaded_at", "timestamp", "other")]
_LISTING_TYPES = [("row_id", "bigint", "numeric"), ("brand", "string", "categorical"),
                  ("mileage", "bigint", "numeric"), ("engine_power", "bigint", "numeric"),
                  ("fuel", "string", "categorical"), ("paint_color", "string", "categorical"),
                  ("car_type", "string", "categorical")] + [
                     (c, "boolean", "boolean") for c in (
                         "private_parking_available", "has_gps", "has_air_conditioning",
                         "automatic_car", "has_connect", "has_speed_regulator", "winter_tires")] + [
                  ("rental_price_per_day", "bigint", "numeric")]


# ---------------------------------------------------------------- rentals

def rentals_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.column_profile(read_rentals(spark, tables_dir))


RENTALS_COLUMN_PROFILE_SQL = _profile_sql("rentals", _RENTAL_TYPES)


def rentals_missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.missing_report(read_rentals(spark, tables_dir))


RENTALS_MISSING_REPORT_SQL = _missing_sql(
    "rentals", [c for c, _, _ in _RENTAL_TYPES],
    ("delay_at_checkout_in_minutes", "time_delta_with_previous_rental_in_minutes"))


def rentals_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe_numeric(read_rentals(spark, tables_dir).select(*RENTAL_NUMERIC), RENTAL_NUMERIC)


RENTALS_DESCRIBE_NUMERIC_SQL = _describe_sql("rentals", RENTAL_NUMERIC)


def delay_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    view = current_view(spark, tables_dir)
    return P.histogram(view, F.col(DELAY), bins)


def _histogram_sql(values_cte: str, bins: int) -> str:
    return values_cte + f"""
, b AS (SELECT min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL)
, c AS (
  SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1}) END AS INTEGER) AS bin,
         count(*) AS n
  FROM v, b WHERE x IS NOT NULL GROUP BY 1
)
, g AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT g.bin, lo + g.bin * (hi - lo) / {bins} AS bin_low, lo + (g.bin + 1) * (hi - lo) / {bins} AS bin_high,
       coalesce(c.n, 0) AS n
FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
WHERE lo IS NOT NULL AND (hi <> lo OR g.bin = 0)
ORDER BY g.bin
"""


DELAY_HISTOGRAM_SQL = _histogram_sql(CURRENT_RENTALS_SQL + ", v AS (SELECT delay AS x FROM r)", 100)


def delay_quantiles_approx(spark: SparkSession, tables_dir: str,
                           probs: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                           relative_error: float = 0.0001) -> DataFrame:
    """Approximate delay quantiles overall and per segment: a ``rollup`` over the
    segment gives every group from one pass, each with a bounded-size sketch."""
    view = current_view(spark, tables_dir)
    acc = approx_rank_accuracy(relative_error)
    q = (view.rollup("segment")
             .agg(F.percentile_approx(DELAY, list(probs), acc).alias("_v"),
                  F.grouping("segment").alias("_total"))
             .select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("segment")).alias("grp"),
                     "_v")
             .where(F.col("grp").isNotNull() & F.col("_v").isNotNull()))
    entries = F.array(*[F.struct(F.lit(float(p)).alias("q"), F.col("_v")[i].alias("value"))
                        for i, p in enumerate(probs)])
    return q.select("grp", F.inline(entries))


# ---------------------------------------------------------------- listings

def listings_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.column_profile(read_car_listings(spark, tables_dir))


LISTINGS_COLUMN_PROFILE_SQL = _profile_sql("car_listings", _LISTING_TYPES)


def listings_missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.missing_report(read_car_listings(spark, tables_dir))


LISTINGS_MISSING_REPORT_SQL = _missing_sql("car_listings", [c for c, _, _ in _LISTING_TYPES])


def listings_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe_numeric(read_car_listings(spark, tables_dir).select(*LISTING_NUMERIC),
                              LISTING_NUMERIC)


LISTINGS_DESCRIBE_NUMERIC_SQL = _describe_sql("car_listings", LISTING_NUMERIC)


def listings_describe_approx(spark: SparkSession, tables_dir: str,
                             relative_error: float = 0.0001) -> DataFrame:
    return P.describe_approx(read_car_listings(spark, tables_dir).select(*LISTING_NUMERIC),
                             LISTING_NUMERIC, approx_rank_accuracy(relative_error))


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.value_summary(read_car_listings(spark, tables_dir).select(PRICE), PRICE)


PRICE_SUMMARY_SQL = """
SELECT count(rental_price_per_day) AS count, min(rental_price_per_day)::DOUBLE AS min,
       max(rental_price_per_day)::DOUBLE AS max, avg(rental_price_per_day::DOUBLE) AS mean,
       quantile_cont(rental_price_per_day::DOUBLE, 0.5) AS median,
       stddev_samp(rental_price_per_day::DOUBLE) AS std,
       quantile_cont(rental_price_per_day::DOUBLE, 0.25) AS q25,
       quantile_cont(rental_price_per_day::DOUBLE, 0.75) AS q75
FROM car_listings
"""


def price_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    return P.histogram(read_car_listings(spark, tables_dir).select(PRICE), F.col(PRICE), bins)


PRICE_HISTOGRAM_SQL = _histogram_sql(
    "WITH v AS (SELECT rental_price_per_day::DOUBLE AS x FROM car_listings)", 50)


def log_price_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    listings = read_car_listings(spark, tables_dir).select(PRICE).where(F.col(PRICE) > -1)
    return P.histogram(listings, F.log1p(F.col(PRICE)), bins)


LOG_PRICE_HISTOGRAM_SQL = _histogram_sql(
    "WITH v AS (SELECT ln(1 + rental_price_per_day::DOUBLE) AS x FROM car_listings "
    "WHERE rental_price_per_day > -1)", 50)

_FENCES_SQL = """
WITH q AS (
  SELECT quantile_cont(rental_price_per_day::DOUBLE, 0.25) AS q1,
         quantile_cont(rental_price_per_day::DOUBLE, 0.5) AS median,
         quantile_cont(rental_price_per_day::DOUBLE, 0.75) AS q3
  FROM car_listings
), f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
"""


def price_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.box_summary(read_car_listings(spark, tables_dir).select(PRICE), PRICE)


PRICE_BOX_SUMMARY_SQL = _FENCES_SQL + """
SELECT q1, median, q3, iqr, lower_fence, upper_fence,
       (SELECT min(rental_price_per_day)::DOUBLE FROM car_listings WHERE rental_price_per_day >= lower_fence) AS lower_whisker,
       (SELECT max(rental_price_per_day)::DOUBLE FROM car_listings WHERE rental_price_per_day <= upper_fence) AS upper_whisker,
       (SELECT count(*) FROM car_listings WHERE rental_price_per_day < lower_fence OR rental_price_per_day > upper_fence) AS n_outliers
FROM f
"""


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = read_car_listings(spark, tables_dir).select("row_id", PRICE)
    return P.iqr_outliers(listings, PRICE).select("row_id", PRICE, "side")


PRICE_OUTLIERS_SQL = _FENCES_SQL + """
SELECT row_id, rental_price_per_day,
       CASE WHEN rental_price_per_day < lower_fence THEN 'low' ELSE 'high' END AS side
FROM car_listings, f
WHERE rental_price_per_day < lower_fence OR rental_price_per_day > upper_fence
"""


def price_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.outlier_summary(read_car_listings(spark, tables_dir).select(PRICE), PRICE)


PRICE_OUTLIER_SUMMARY_SQL = _FENCES_SQL + """
, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE rental_price_per_day < lower_fence
                                               OR rental_price_per_day > upper_fence) AS k
        FROM car_listings, f)
SELECT k AS n_outliers, CASE WHEN n = 0 THEN 0.0 ELSE 100.0::DOUBLE * k / n END AS outlier_pct,
       lower_fence, upper_fence
FROM c, f
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.correlation_matrix(read_car_listings(spark, tables_dir).select(*LISTING_NUMERIC),
                                LISTING_NUMERIC)


def _corr_expr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN regr_sxx({a}::DOUBLE, {a}::DOUBLE) > 0 THEN 1.0 END"
    sxx = f"regr_sxx({b}::DOUBLE, {a}::DOUBLE)"
    syy = f"regr_syy({b}::DOUBLE, {a}::DOUBLE)"
    sxy = f"regr_sxy({b}::DOUBLE, {a}::DOUBLE)"
    return (f"CASE WHEN {sxx} * {syy} > 0 "
            f"THEN greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_expr(min(a, b, key=LISTING_NUMERIC.index), max(a, b, key=LISTING_NUMERIC.index))} AS corr FROM car_listings"
    for a in LISTING_NUMERIC for b in LISTING_NUMERIC)


def price_target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.target_correlations(read_car_listings(spark, tables_dir).select(*LISTING_NUMERIC),
                                 PRICE, LISTING_NUMERIC)


PRICE_TARGET_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_corr_expr(c, PRICE)} AS corr FROM car_listings"
    for c in LISTING_NUMERIC)


def top_correlated_features(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return P.top_correlated(read_car_listings(spark, tables_dir).select(*LISTING_NUMERIC),
                            PRICE, k, LISTING_NUMERIC)


TOP_CORRELATED_FEATURES_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_corr_expr(c, PRICE)} AS corr FROM car_listings"
    for c in LISTING_NUMERIC if c != PRICE) + """)
SELECT column_name, corr, abs(corr) AS abs_corr,
       CAST(row_number() OVER (ORDER BY abs(corr) DESC, column_name) AS INTEGER) AS rank
FROM c WHERE corr IS NOT NULL ORDER BY rank LIMIT 10
"""


# ---------------------------------------------------------------- cleaning

def complete_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.drop_incomplete(read_car_listings(spark, tables_dir))


_ALL_LISTING_COLUMNS = [c for c, _, _ in _LISTING_TYPES]
COMPLETE_LISTINGS_SQL = "SELECT * FROM car_listings WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in _ALL_LISTING_COLUMNS)


def listing_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.features import training_frame
    return training_frame(read_car_listings(spark, tables_dir))


LISTING_DEDUP_SQL = "SELECT DISTINCT * FROM (" + COMPLETE_LISTINGS_SQL + ")"


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cleaning_report(read_car_listings(spark, tables_dir))


CLEANING_REPORT_SQL = """
WITH c AS (""" + COMPLETE_LISTINGS_SQL + """),
a AS (SELECT count(*) AS rows_in, CAST(""" + " + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)" for c in _ALL_LISTING_COLUMNS) + """ AS BIGINT) AS null_cells
      FROM car_listings),
b AS (SELECT count(*) AS rows_complete FROM c),
d AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT * FROM c))
SELECT rows_in, null_cells, rows_complete, rows_complete - n_distinct AS duplicate_rows, n_distinct AS rows_final
FROM a, b, d
"""
