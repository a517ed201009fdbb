"""Delay jobs against their reference SQL on the sample tables and on the
table copy with nulls, repeated rows and repeated keys."""

import pytest

from rentalytics.plans import delay_jobs as J

from .helpers import assert_matches_sql, data_dir

CASES = [
    (J.delay_overview, J.DELAY_OVERVIEW_SQL),
    (J.delay_by_checkin_type, J.DELAY_BY_CHECKIN_TYPE_SQL),
    (J.lateness_by_checkin_type, J.LATENESS_BY_CHECKIN_TYPE_SQL),
    (J.worst_checkin_type, J.WORST_CHECKIN_TYPE_SQL),
    (J.lateness_by_car, J.LATENESS_BY_CAR_SQL),
    (J.consecutive_share, J.CONSECUTIVE_SHARE_SQL),
    (J.conflict_summary, J.CONFLICT_SUMMARY_SQL),
    (J.threshold_sweep, J.THRESHOLD_SWEEP_SQL),
    (J.threshold_tradeoff, J.THRESHOLD_TRADEOFF_SQL),
    (J.best_threshold, J.BEST_THRESHOLD_SQL),
    (J.threshold_grid_full, J.THRESHOLD_GRID_FULL_SQL),
    (J.threshold_impact, J.THRESHOLD_IMPACT_SQL),
    (J.threshold_sweep_by_scope, J.THRESHOLD_SWEEP_BY_SCOPE_SQL),
    (J.filtered_threshold_impact, J.FILTERED_THRESHOLD_IMPACT_SQL),
    (J.segment_filter, J.SEGMENT_FILTER_SQL),
    (J.scope_filter, J.SCOPE_FILTER_SQL),
    (J.late_rentals, J.LATE_RENTALS_SQL),
    (J.consecutive_rentals, J.CONSECUTIVE_RENTALS_SQL),
    (J.conflict_flags, J.CONFLICT_FLAGS_SQL),
    (J.blocked_rentals, J.BLOCKED_RENTALS_SQL),
    (J.solved_conflicts, J.SOLVED_CONFLICTS_SQL),
    (J.rental_preview, J.RENTAL_PREVIEW_SQL),
    (J.checkin_type_values, J.CHECKIN_TYPE_VALUES_SQL),
    (J.rental_load_audit, J.RENTAL_LOAD_AUDIT_SQL),
    (J.previous_rental_conflicts, J.PREVIOUS_RENTAL_CONFLICTS_SQL),
    (J.late_rate_by_load_week, J.LATE_RATE_BY_LOAD_WEEK_SQL),
    (J.revision_impact, J.REVISION_IMPACT_SQL),
    (J.car_conflict_chains, J.CAR_CONFLICT_CHAINS_SQL),
    (J.policy_backtest, J.POLICY_BACKTEST_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, dataset):
    tables = data_dir(dataset)
    assert_matches_sql(job(spark, tables), sql, tables)
