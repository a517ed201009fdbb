"""Profiling jobs against reference SQL, and approximate quantiles against
their rank guarantee."""

import pytest

from rentalytics.plans import profile_jobs as J

from .helpers import assert_matches_sql, data_dir, duckdb_frame

CASES = [
    (J.rentals_column_profile, J.RENTALS_COLUMN_PROFILE_SQL),
    (J.rentals_missing_report, J.RENTALS_MISSING_REPORT_SQL),
    (J.rentals_describe_numeric, J.RENTALS_DESCRIBE_NUMERIC_SQL),
    (J.delay_histogram, J.DELAY_HISTOGRAM_SQL),
    (J.listings_column_profile, J.LISTINGS_COLUMN_PROFILE_SQL),
    (J.listings_missing_report, J.LISTINGS_MISSING_REPORT_SQL),
    (J.listings_describe_numeric, J.LISTINGS_DESCRIBE_NUMERIC_SQL),
    (J.price_summary, J.PRICE_SUMMARY_SQL),
    (J.price_histogram, J.PRICE_HISTOGRAM_SQL),
    (J.log_price_histogram, J.LOG_PRICE_HISTOGRAM_SQL),
    (J.price_box_summary, J.PRICE_BOX_SUMMARY_SQL),
    (J.price_outliers, J.PRICE_OUTLIERS_SQL),
    (J.price_outlier_summary, J.PRICE_OUTLIER_SUMMARY_SQL),
    (J.correlation_matrix, J.CORRELATION_MATRIX_SQL),
    (J.price_target_correlations, J.PRICE_TARGET_CORRELATIONS_SQL),
    (J.top_correlated_features, J.TOP_CORRELATED_FEATURES_SQL),
    (J.complete_listings, J.COMPLETE_LISTINGS_SQL),
    (J.listing_dedup, J.LISTING_DEDUP_SQL),
    (J.cleaning_report, J.CLEANING_REPORT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, dataset):
    tables = data_dir(dataset)
    assert_matches_sql(job(spark, tables), sql, tables)


def _rank_ok(values_sql, tables, value, q):
    """Rank interval of ``value`` among the values intersects q*n +- (0.001*n + 1)."""
    row = duckdb_frame(
        f"WITH v AS ({values_sql}) SELECT count(*) AS n, count(*) FILTER (WHERE x < {value!r}) AS below, "
        f"count(*) FILTER (WHERE x <= {value!r}) AS upto FROM v", tables).iloc[0]
    n, lo_rank, hi_rank = int(row.n), int(row.below) + 1, int(row.upto)
    slack = 0.001 * n + 1
    return hi_rank >= lo_rank and lo_rank <= q * n + slack and hi_rank >= q * n - slack


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_delay_quantiles_approx_within_rank_bound(spark, dataset):
    tables = data_dir(dataset)
    rows = J.delay_quantiles_approx(spark, tables).collect()
    groups = {r.grp for r in rows}
    assert groups == {"all", "connect", "mobile"}
    assert len(rows) == 3 * 7
    for r in rows:
        cond = "TRUE" if r.grp == "all" else f"NULLIF(lower(trim(checkin_type)), '') = '{r.grp}'"
        values = ("SELECT delay_at_checkout_in_minutes AS x FROM rentals "
                  "QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1")
        values = f"SELECT x FROM ({values.replace('AS x FROM rentals', 'AS x, checkin_type FROM rentals')}) WHERE {cond} AND x IS NOT NULL"
        assert _rank_ok(values, tables, r.value, r.q), r


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_listings_describe_approx(spark, dataset):
    tables = data_dir(dataset)
    rows = J.listings_describe_approx(spark, tables).collect()
    assert [r.column_name for r in rows] == J.LISTING_NUMERIC
    exact = duckdb_frame(J.LISTINGS_DESCRIBE_NUMERIC_SQL, tables).set_index("column_name")
    for r in rows:
        e = exact.loc[r.column_name]
        assert r["count"] == e["count"] and r["min"] == e["min"] and r["max"] == e["max"]
        assert abs(r["mean"] - e["mean"]) <= 1e-9 * max(1.0, abs(e["mean"]))
        values = f"SELECT {r.column_name}::DOUBLE AS x FROM car_listings WHERE {r.column_name} IS NOT NULL"
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, tables, v, q), (r.column_name, q, v)
