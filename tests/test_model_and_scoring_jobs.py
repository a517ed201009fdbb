"""Registry, package-quality and scoring jobs against reference SQL."""

import pytest

from rentalytics.plans import model_jobs as M
from rentalytics.plans import scoring_jobs as S

from .helpers import assert_matches_sql, data_dir, duckdb_frame

CASES = [
    (M.model_catalog, M.MODEL_CATALOG_SQL),
    (M.model_feature_list, M.MODEL_FEATURE_LIST_SQL),
    (M.overfit_check, M.OVERFIT_CHECK_SQL),
    (M.load_model_package, M.LOAD_MODEL_PACKAGE_SQL),
    (M.promote_if_better, M.PROMOTE_IF_BETTER_SQL),
    (M.regression_metrics, M.REGRESSION_METRICS_SQL),
    (M.best_model, M.BEST_MODEL_SQL),
    (M.model_leaderboard, M.MODEL_LEADERBOARD_SQL),
    (M.prediction_errors, M.PREDICTION_ERRORS_SQL),
    (M.residual_summary, M.RESIDUAL_SUMMARY_SQL),
    (M.residual_histogram, M.RESIDUAL_HISTOGRAM_SQL),
    (S.request_validation, S.REQUEST_VALIDATION_SQL),
    (S.scoring_rejects_summary, S.SCORING_REJECTS_SUMMARY_SQL),
    (S.score_vectors, S.SCORE_VECTORS_SQL),
    (S.client_reject_trend, S.CLIENT_REJECT_TREND_SQL),
    (S.challenger_shadow_scoring, S.CHALLENGER_SHADOW_SCORING_SQL),
    (S.scoring_input_drift, S.SCORING_INPUT_DRIFT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, dataset):
    tables = data_dir(dataset)
    assert_matches_sql(job(spark, tables), sql, tables, rel=1e-8, abs_=1e-8)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_priced_vectors_round_to_cents(spark, dataset):
    """Prices match the reference to the cent; a prediction within 1e-9 of a
    half cent may round either way."""
    tables = data_dir(dataset)
    raw = {(r.request_id, r.vector_index): r.prediction
           for r in S.score_vectors(spark, tables).collect()}
    got = {(r.request_id, r.vector_index): r.price for r in S.priced_vectors(spark, tables).collect()}
    ref = duckdb_frame(S.PRICED_VECTORS_SQL, tables)
    want = {(r.request_id, r.vector_index): r.price for r in ref.itertuples()}
    assert got.keys() == want.keys()
    if dataset == "sf0.01":
        assert len(got) > 0
    for k, price in got.items():
        if abs(price - want[k]) > 1e-9:
            p = raw[k]
            assert abs(abs(p * 100 - int(p * 100)) - 0.5) < 1e-7 * max(1.0, abs(p)), (k, price, want[k], p)
        assert price >= 0.0


@pytest.mark.parametrize("dataset", ["sf0.01"])
def test_price_scoring_batch_agrees_with_parts(spark, dataset):
    tables = data_dir(dataset)
    out = S.price_scoring_batch(spark, tables)
    rows = {r.request_id: r for r in out.collect()}
    validation = {r.request_id: r for r in S.request_validation(spark, tables).collect()}
    assert rows.keys() == validation.keys()
    priced = {}
    for r in S.priced_vectors(spark, tables).collect():
        priced.setdefault(r.request_id, {})[r.vector_index] = r.price
    for rid, r in rows.items():
        assert r.reject_reason == validation[rid].reject_reason
        assert r.n_vectors == validation[rid].n_vectors
        if r.reject_reason is None:
            assert r.prices == [priced[rid][i] for i in range(len(priced[rid]))]
        else:
            assert r.prices is None
