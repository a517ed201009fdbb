"""Feature jobs against reference SQL, and split/fold properties."""

import pytest
from pyspark.sql import functions as F

from rentalytics.operators import features as X
from rentalytics.plans import feature_jobs as J

from .helpers import assert_matches_sql, data_dir

CASES = [
    (J.training_frame, J.TRAINING_FRAME_SQL),
    (J.feature_layout, J.FEATURE_LAYOUT_SQL),
    (J.one_hot_listings, J.ONE_HOT_LISTINGS_SQL),
    (J.train_test_split, J.TRAIN_TEST_SPLIT_SQL),
    (J.robust_scale_fit, J.ROBUST_SCALE_FIT_SQL),
    (J.robust_scale_apply, J.ROBUST_SCALE_APPLY_SQL),
    (J.scaled_moments, J.SCALED_MOMENTS_SQL),
    (J.relisted_cars, J.RELISTED_CARS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, dataset):
    tables = data_dir(dataset)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    tables = data_dir("sf0.01")
    a = {r.row_id: r.split for r in J.train_test_split(spark, tables).collect()}
    frame = X.training_frame(spark.read.parquet(f"{tables}/car_listings.parquet")).repartition(3)
    b = {r.row_id: r.split for r in frame.select("row_id", X.split_column().alias("split")).collect()}
    assert a == b
    test_share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.17 < test_share < 0.23
    folds = J.cv_fold_assignment(spark, tables)
    again = J.cv_fold_assignment(spark, tables).repartition(7)
    assert sorted(folds.collect()) == sorted(again.collect())
    counts = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2, 3, 4}
    total = sum(counts.values())
    assert total == sum(v == "train" for v in a.values())


def test_fold_shares_on_large_table(spark):
    folds = J.cv_fold_assignment(spark, data_dir("sf0.1"))
    counts = [r["count"] for r in folds.groupBy("fold").count().collect()]
    total = sum(counts)
    assert total > 10_000
    assert all(abs(c / total - 0.2) <= 0.01 for c in counts)


def test_robust_scaling_keeps_zero_iqr_features(spark):
    """Nine zeros and a one: median 0, scale 1, and the one stays 1."""
    df = spark.createDataFrame([([0.0],)] * 9 + [([1.0],)], "features array<double>")
    layout = X.FeatureLayout(numeric=(), flags=("f",), levels={})
    stats = X.robust_scale_fit(df, layout).collect()[0]
    assert (stats.center, stats.q1, stats.q3, stats.scale) == (0.0, 0.0, 0.0, 1.0)
    scaling = X.ScalingStats((stats.center,), (stats.scale,))
    out = [r[0][0] for r in df.select(scaling.scaled(F.col("features"))).collect()]
    assert sorted(out) == [0.0] * 9 + [1.0]
