"""Registry jobs: catalog views of saved price-model packages, package checks,
promotion decisions, and the quality of the linear packages on the held-out
listings.

Each job takes ``(spark, tables_dir)``. Reference SQL (DuckDB dialect over
views named like the tables) sits beside the jobs it describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as E
from ..operators import features as X
from ..operators import profiling as P
from ..operators import registry as R
from ..sources.tables import read_car_listings, read_model_registry
from .feature_jobs import _LISTING_COLUMNS
from .profile_jobs import _histogram_sql

LISTING_KEEP = ("row_id",)


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.model_catalog(read_model_registry(spark, tables_dir))


MODEL_CATALOG_SQL = """
SELECT model_id, model_name, family, stage, target_name, CAST(len(feature_names) AS INTEGER) AS n_features,
       coefficients IS NOT NULL AS has_coefficients,
       coalesce((coefficients IS NULL OR len(coefficients) = len(feature_names))
                AND len(center) = len(feature_names) AND len(scale) = len(feature_names), false) AS consistent,
       metrics.r2_test AS r2_test, metrics.rmse_test AS rmse_test, metrics.mae_test AS mae_test,
       metrics.mape_test AS mape_test, created_at
FROM model_registry
"""


def model_feature_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.model_feature_list(read_model_registry(spark, tables_dir))


MODEL_FEATURE_LIST_SQL = """
SELECT model_id, CAST(generate_subscripts(feature_names, 1) - 1 AS INTEGER) AS position,
       unnest(feature_names) AS feature_name
FROM model_registry
"""


def overfit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.overfit_check(read_model_registry(spark, tables_dir))


OVERFIT_CHECK_SQL = """
SELECT model_id, model_name, metrics.r2_train - metrics.r2_test AS r2_gap,
       metrics.r2_train - metrics.r2_test > 0.1 AS overfit
FROM model_registry
"""


def load_model_package(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    return R.load_model_package(read_model_registry(spark, tables_dir), model_id)


LOAD_MODEL_PACKAGE_SQL = """
WITH p AS (SELECT * FROM model_registry WHERE stage = 'production'
           ORDER BY created_at DESC, model_id DESC LIMIT 1)
SELECT model_id, coalesce(model_name, 'Unknown') AS model_name, CAST(len(feature_names) AS INTEGER) AS n_features,
       coalesce(feature_names IS NOT NULL AND center IS NOT NULL AND scale IS NOT NULL
                AND len(center) = len(feature_names) AND len(scale) = len(feature_names)
                AND (coefficients IS NULL OR len(coefficients) = len(feature_names)), false) AS loadable,
       metrics.r2_test AS r2_test, metrics.rmse_test AS rmse_test, metrics.mae_test AS mae_test,
       metrics.mape_test AS mape_test
FROM p
"""


def promote_if_better(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.promote_if_better(read_model_registry(spark, tables_dir))


PROMOTE_IF_BETTER_SQL = """
WITH c AS (
  SELECT * FROM model_registry WHERE stage = 'staging'
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, model_id DESC) = 1
), i AS (
  SELECT * FROM model_registry WHERE stage <> 'staging'
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, model_id DESC) = 1
)
SELECT c.model_name, c.model_id AS candidate_id, i.model_id AS incumbent_id,
       c.metrics.r2_test AS candidate_r2, i.metrics.r2_test AS incumbent_r2,
       i.model_id IS NULL OR coalesce(c.metrics.r2_test > i.metrics.r2_test, false) AS promote
FROM c LEFT JOIN i ON c.model_name = i.model_name
"""


# ---------------------------------------------------------------- package quality

def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = X.training_frame(read_car_listings(spark, tables_dir))
    return frame.withColumn("split", X.split_column()).withColumn(
        "label", F.col(X.LABEL).cast("double"))


def _package_scores(spark: SparkSession, tables_dir: str, packages) -> DataFrame:
    return E.package_predictions(_frame(spark, tables_dir), packages, ["row_id", "split", "label"])


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    packages = R.fetch_packages(read_model_registry(spark, tables_dir))
    scored = _package_scores(spark, tables_dir, packages).where(F.col("split") == "test")
    return E.regression_metrics(scored, ["model_id", "model_name"]).select(
        "model_id", "model_name", "n", "r2", "rmse", "mae", "mape")


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    packages = R.fetch_packages(read_model_registry(spark, tables_dir))
    metrics = E.split_metrics(_package_scores(spark, tables_dir, packages), ["model_id", "model_name"])
    return E.rank_by(metrics, "r2_test", "model_id").select(
        "model_id", "model_name", "r2_train", "r2_test", "rmse_test", "mae_test", "mape_test",
        "overfit", "rank")


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics = regression_metrics(spark, tables_dir)
    return (metrics.orderBy(F.col("r2").desc(), F.col("model_id").asc()).limit(1)
                   .select("model_id", "model_name", "r2"))


def _production_test_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, package = R.fetch_production(read_model_registry(spark, tables_dir))
    frame = _frame(spark, tables_dir).where(F.col("split") == "test")
    scored = E.package_predictions(frame, [package] if package else [], ["row_id", "label"])
    return scored


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.prediction_errors(_production_test_scores(spark, tables_dir))


def residual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.residual_summary(_production_test_scores(spark, tables_dir))


def residual_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    scored = _production_test_scores(spark, tables_dir)
    return P.histogram(scored, F.col("label") - F.col("prediction"), bins)


_USABLE_SQL = ("coefficients IS NOT NULL AND center IS NOT NULL AND scale IS NOT NULL "
               "AND len(coefficients) = len(feature_names) AND len(center) = len(feature_names) "
               "AND len(scale) = len(feature_names)")

_VALUE_CASES = " ".join(f"WHEN '{c}' THEN tf.{c}::DOUBLE"
                        for c in list(X.NUMERIC_FEATURES) + list(X.FLAG_FEATURES) + ["rental_price_per_day"])
_DUMMY_CASES = " ".join(f"WHEN starts_with(f.fname, '{c}_') THEN (tf.{c} = substr(f.fname, {len(c) + 2}))::DOUBLE"
                        for c in X.CATEGORICAL_FEATURES)


def _package_prediction_sql(models: str) -> str:
    """Predictions of the packages in CTE ``m`` for every cleaned listing."""
    return """
WITH tf AS (
  SELECT DISTINCT * FROM car_listings WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _LISTING_COLUMNS) + f"""
), m AS ({models}), f AS (
  SELECT model_id, model_name, intercept, unnest(feature_names) AS fname, unnest(coefficients) AS c,
         unnest(center) AS mu, unnest(scale) AS s
  FROM m
), pred AS (
  SELECT f.model_id, any_value(f.model_name) AS model_name, tf.row_id,
         any_value(tf.rental_price_per_day)::DOUBLE AS y,
         any_value(md5('42:' || CAST(tf.row_id AS VARCHAR)) < '33333333') AS is_test,
         any_value(f.intercept) + sum(f.c * (CASE f.fname {_VALUE_CASES} ELSE CASE {_DUMMY_CASES} END END - f.mu) / f.s) AS p
  FROM tf CROSS JOIN f GROUP BY f.model_id, tf.row_id
)
"""


_METRICS_SELECT = """
  count(*) AS n,
  CASE WHEN var_pop(y) * count(*) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
  sqrt(sum((y - p) * (y - p)) / count(*)) AS rmse, avg(abs(y - p)) AS mae,
  100 * avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape
"""

REGRESSION_METRICS_SQL = _package_prediction_sql(f"SELECT * FROM model_registry WHERE {_USABLE_SQL}") + f"""
SELECT model_id, any_value(model_name) AS model_name, {_METRICS_SELECT}
FROM pred WHERE is_test GROUP BY model_id
"""

BEST_MODEL_SQL = "SELECT model_id, model_name, r2 FROM (" + REGRESSION_METRICS_SQL + \
    ") ORDER BY r2 DESC, model_id ASC LIMIT 1"

MODEL_LEADERBOARD_SQL = _package_prediction_sql(f"SELECT * FROM model_registry WHERE {_USABLE_SQL}") + f"""
, s AS (SELECT model_id, any_value(model_name) AS model_name, is_test, {_METRICS_SELECT}
        FROM pred GROUP BY model_id, is_test)
, w AS (
  SELECT a.model_id, a.model_name, a.r2 AS r2_train, b.r2 AS r2_test, b.rmse AS rmse_test,
         b.mae AS mae_test, b.mape AS mape_test, a.r2 - b.r2 > 0.1 AS overfit
  FROM s a JOIN s b ON a.model_id = b.model_id AND NOT a.is_test AND b.is_test
)
SELECT *, CAST(row_number() OVER (ORDER BY r2_test DESC, model_id ASC) AS INTEGER) AS rank FROM w
"""

_PRODUCTION_SQL = (f"SELECT * FROM (SELECT * FROM model_registry WHERE stage = 'production' "
                   f"ORDER BY created_at DESC, model_id DESC LIMIT 1) WHERE {_USABLE_SQL}")

PREDICTION_ERRORS_SQL = _package_prediction_sql(_PRODUCTION_SQL) + """
SELECT row_id, y AS actual, p AS predicted, y - p AS residual, abs(y - p) AS abs_error,
       CASE WHEN y <> 0 THEN 100.0 * abs(y - p) / abs(y) END AS pct_error
FROM pred WHERE is_test
"""

RESIDUAL_SUMMARY_SQL = _package_prediction_sql(_PRODUCTION_SQL) + """
SELECT count(*) AS n, avg(y - p) AS mean_residual, stddev_samp(y - p) AS std_residual,
       min(y) AS min_actual, max(y) AS max_actual
FROM pred WHERE is_test
"""

RESIDUAL_HISTOGRAM_SQL = _package_prediction_sql(_PRODUCTION_SQL) + """
, v AS (SELECT y - p AS x FROM pred WHERE is_test)
""" + _histogram_sql("", 50)[1:]
