"""Scoring jobs over the raw price requests and the production package.

Each job takes ``(spark, tables_dir)``. The production package is read once
per job (one registry row). Reference SQL (DuckDB dialect over views named
like the tables) sits beside the jobs it describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import call_monitor as C
from ..operators import registry as R
from ..operators import scoring as S
from ..operators.features import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES, training_frame
from ..session import new_run_dir, stored
from ..sources.tables import CAR_LISTINGS_SCHEMA, read_car_listings, read_model_registry, read_price_requests


def calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.first_receipts(read_price_requests(spark, tables_dir))


def request_validation(spark: SparkSession, tables_dir: str, width: int = S.DEFAULT_WIDTH) -> DataFrame:
    return S.request_validation(calls(spark, tables_dir), width)


def scoring_rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.rejects_summary(calls(spark, tables_dir), S.DEFAULT_WIDTH)


def _production(spark: SparkSession, tables_dir: str):
    _, package = R.fetch_production(read_model_registry(spark, tables_dir))
    return package


def score_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.score_vectors(calls(spark, tables_dir), _production(spark, tables_dir))


def priced_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.priced_vectors(calls(spark, tables_dir), _production(spark, tables_dir))


def price_scoring_batch_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Price every call; write priced calls to ``out_dir/priced`` and rejected
    ones with their reason to ``out_dir/rejected`` (the folder must be new)."""
    requests = read_price_requests(spark, tables_dir)
    result = S.price_calls(S.first_receipts(requests), _production(spark, tables_dir))
    result = stored(result, "price_scoring_batch")
    result.where("reject_reason IS NULL").write.mode("errorifexists").parquet(f"{out_dir}/priced")
    result.where("reject_reason IS NOT NULL").write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/priced").unionByName(spark.read.parquet(f"{out_dir}/rejected"))


def price_scoring_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch scoring job writing into a new folder under the shared checkpoint root."""
    return price_scoring_batch_to(spark, tables_dir, new_run_dir(spark, "price_scoring_batch"))


def client_reject_trend(spark: SparkSession, tables_dir: str, width: int = S.DEFAULT_WIDTH) -> DataFrame:
    """Daily reject reasons per client next to the client's earlier days."""
    return C.client_reject_trend(calls(spark, tables_dir), width)


def challenger_shadow_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every other usable package would charge for the calls received so far."""
    packages = R.fetch_packages(read_model_registry(spark, tables_dir))
    return C.challenger_prices(calls(spark, tables_dir), _production(spark, tables_dir), packages)


def scoring_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cars that clients ask prices for each month against the listings that models learn from."""
    row = R.production_model(read_model_registry(spark, tables_dir)).first()
    return C.input_drift(calls(spark, tables_dir), training_frame(read_car_listings(spark, tables_dir)),
                         row["feature_names"] if row else [])


# ---------------------------------------------------------------- reference SQL

def _validation_sql(width: str, head: str = "") -> str:
    return f"""
WITH {head} calls AS (
  SELECT *, {width} AS _width FROM price_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
), p AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS top FROM calls
), q AS (SELECT *, CASE WHEN top = 'OBJECT' THEN json_type(body, '$.input') END AS itype FROM p
), r AS (SELECT *, CASE WHEN itype = 'ARRAY' THEN json_extract(body, '$.input[*]') END AS vecs FROM q
), v AS (
  SELECT *, CAST(len(vecs) AS INTEGER) AS n_vectors,
    CASE WHEN top IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
         WHEN itype IS DISTINCT FROM 'ARRAY' THEN 'missing_input'
         WHEN len(vecs) = 0 THEN 'empty_input'
         WHEN NOT coalesce(list_bool_and(list_transform(vecs, lambda e:
                json_type(e) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(e, '$[*]'),
                  lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'))), true))), true)
              THEN 'non_numeric'
         WHEN NOT coalesce(list_bool_and(list_transform(vecs, lambda e: json_array_length(e) = _width)), true)
              THEN 'wrong_width'
    END AS reject_reason
  FROM r
)
"""


REQUEST_VALIDATION_SQL = _validation_sql("56") + """
SELECT request_id, client_name, received_at, n_vectors, reject_reason, reject_reason IS NULL AS valid FROM v
"""

SCORING_REJECTS_SUMMARY_SQL = _validation_sql("56") + """
SELECT client_name, coalesce(reject_reason, 'ok') AS outcome, count(*) AS calls,
       CAST(coalesce(sum(n_vectors), 0) AS BIGINT) AS vectors
FROM v GROUP BY 1, 2
"""

# The production package (latest 'production' row) and, when usable, the same row as ``u``.
_PRODUCTION_HEAD = """
prod AS (SELECT * FROM model_registry WHERE stage = 'production' ORDER BY created_at DESC, model_id DESC LIMIT 1),
u AS (SELECT * FROM prod WHERE coefficients IS NOT NULL AND center IS NOT NULL AND scale IS NOT NULL
      AND len(coefficients) = len(feature_names) AND len(center) = len(feature_names)
      AND len(scale) = len(feature_names)),
"""

_SCORES_SQL = _validation_sql("(SELECT len(feature_names) FROM u)", _PRODUCTION_HEAD) + """
, e AS (
  SELECT request_id, generate_subscripts(vecs, 1) - 1 AS vector_index, unnest(vecs) AS vec
  FROM v WHERE reject_reason IS NULL
), x AS (
  SELECT request_id, vector_index, list_transform(json_extract(vec, '$[*]'), lambda t: t::DOUBLE) AS xs FROM e
), s AS (
  SELECT request_id, CAST(vector_index AS INTEGER) AS vector_index,
         u.intercept + list_sum(list_transform(range(1, len(xs) + 1),
           lambda i: u.coefficients[i] * (xs[i] - u.center[i]) / u.scale[i])) AS prediction
  FROM x CROSS JOIN u
)
"""

SCORE_VECTORS_SQL = _SCORES_SQL + "SELECT * FROM s"

PRICED_VECTORS_SQL = _SCORES_SQL + """
SELECT request_id, vector_index,
       CASE WHEN prediction IS NOT NULL THEN greatest(round(prediction, 2), 0.0) END AS price
FROM s
"""

CLIENT_REJECT_TREND_SQL = _validation_sql("56") + """
, d AS (SELECT client_name, CAST(received_at AS DATE) AS day, reject_reason FROM v),
days AS (SELECT client_name, day, count(*) AS calls FROM d GROUP BY ALL),
rejected AS (SELECT client_name, day, reject_reason, count(*) AS rejects FROM d WHERE reject_reason IS NOT NULL GROUP BY ALL)
SELECT client_name, day, reject_reason, calls, rejects, 100.0::DOUBLE * rejects / calls AS reject_pct,
       100.0::DOUBLE * coalesce((SELECT sum(o.rejects) FROM rejected o WHERE o.client_name = rejected.client_name AND o.day < rejected.day
                                 AND o.reject_reason = rejected.reject_reason), 0)
         / (SELECT sum(o.calls) FROM days o WHERE o.client_name = rejected.client_name AND o.day < rejected.day) AS earlier_pct
FROM rejected JOIN days USING (client_name, day)
"""

_FEATURE_VALUES_SQL = _validation_sql("(SELECT len(feature_names) FROM prod)", _PRODUCTION_HEAD) + """
, e AS (SELECT request_id, client_name, received_at, unnest(vecs) AS vec FROM v WHERE reject_reason IS NULL),
x AS (SELECT *, list_transform(json_extract(vec, '$[*]'), lambda t: t::DOUBLE) AS xs FROM e)
"""

CHALLENGER_SHADOW_SCORING_SQL = _FEATURE_VALUES_SQL + """
, others AS (
  SELECT m.* FROM model_registry m JOIN u ON m.feature_names = u.feature_names AND m.model_id <> u.model_id
  WHERE m.intercept IS NOT NULL AND u.intercept IS NOT NULL AND len(m.coefficients) = len(m.feature_names)
    AND len(m.center) = len(m.feature_names) AND len(m.scale) = len(m.feature_names)
), prices AS (
  SELECT o.model_id, client_name,
         greatest(u.intercept + list_sum(list_transform(range(1, len(xs) + 1),
           lambda i: u.coefficients[i] * (xs[i] - u.center[i]) / u.scale[i])), 0) AS was,
         greatest(o.intercept + list_sum(list_transform(range(1, len(xs) + 1),
           lambda i: o.coefficients[i] * (xs[i] - o.center[i]) / o.scale[i])), 0) AS now
  FROM x CROSS JOIN u CROSS JOIN others o
)
SELECT model_id, client_name, count(*) AS vectors, avg(was) AS production_mean, avg(now) AS challenger_mean,
       avg(abs(now - was)) AS mean_abs_change, max(abs(now - was)) AS max_abs_change
FROM prices GROUP BY model_id, client_name
"""

SCORING_INPUT_DRIFT_SQL = _FEATURE_VALUES_SQL + """
, l AS (SELECT DISTINCT * FROM car_listings WHERE """ + " AND ".join(
    f"{f.name} IS NOT NULL" for f in CAR_LISTINGS_SCHEMA) + """),
f AS (SELECT generate_subscripts(feature_names, 1) AS i, unnest(feature_names) AS name FROM prod),
values_of AS (
  SELECT i, name, CASE
      """ + "\n      ".join(
    [f"WHEN name = '{c}' THEN {c}::DOUBLE" for c in (*NUMERIC_FEATURES, *FLAG_FEATURES)]
    + [f"WHEN starts_with(name, '{c}_') THEN (name = '{c}_' || {c})::INT::DOUBLE" for c in CATEGORICAL_FEATURES]) + """
    END AS value
  FROM l CROSS JOIN f
), usual AS (SELECT i, name, avg(value) AS m, stddev_pop(value) AS s FROM values_of GROUP BY i, name),
asked AS (
  SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, i, count(*) AS vectors, avg(xs[i]) AS m
  FROM x CROSS JOIN f GROUP BY month, i
)
SELECT month, name AS feature_name, vectors, asked.m AS calls_mean, usual.m AS listings_mean,
       CASE WHEN usual.s <> 0 THEN (asked.m - usual.m) / usual.s END AS shift
FROM asked JOIN usual USING (i)
"""
