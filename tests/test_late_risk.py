"""Laws of the late-return model."""

import math

import pytest
from pyspark.sql import functions as F

from rentalytics.functions.columns import DELAY
from rentalytics.operators import late_risk
from rentalytics.operators.current import current_rentals
from rentalytics.operators.features import is_test_row
from rentalytics.plans import delay_jobs as J
from rentalytics.sources.tables import read_rentals

from .helpers import data_dir


@pytest.fixture(scope="module")
def scored(spark):
    return {r.rental_id: r for r in J.late_return_risk(spark, data_dir("sf0.01")).collect()}


def test_every_test_rental_has_a_calibrated_probability(spark, scored):
    current = current_rentals(read_rentals(spark, data_dir("sf0.01")))
    rows = current.select("rental_id", is_test_row(F.col("rental_id")).alias("test"), (F.coalesce(F.col(DELAY), F.lit(0.0)) > 0).alias("late"),
                          F.lower(F.trim("checkin_type")).alias("segment")).collect()
    assert scored.keys() == {r.rental_id for r in rows if r.test}
    train = [r.late for r in rows if not r.test]
    share = sum(train) / len(train)

    def loss(pairs):
        return -sum(math.log(p if late else 1 - p) for late, p in pairs) / len(scored)

    assert loss((r.late, r.probability) for r in scored.values()) <= 1.01 * loss((r.late, share) for r in scored.values())
    for segment in {r.segment for r in rows}:
        own = [scored[r.rental_id] for r in rows if r.test and r.segment == segment]
        if len(own) >= 1000:
            assert abs(sum(r.probability for r in own) - sum(r.late for r in own)) / len(own) < 0.05


def test_outcomes_of_test_rentals_change_no_probability(spark, scored):
    raw = read_rentals(spark, data_dir("sf0.01"))
    changed = raw.withColumn(DELAY, F.when(is_test_row(F.col("rental_id")), F.lit(99.0)).otherwise(F.col(DELAY)))
    again = late_risk.late_return_risk(current_rentals(changed)).collect()
    assert {r.rental_id: r.probability for r in again} == pytest.approx({k: r.probability for k, r in scored.items()}, abs=1e-6)
    assert all(r.late for r in again)


def test_one_kind_of_outcome_or_none(spark):
    raw = read_rentals(spark, data_dir("odd"))
    on_time = late_risk.late_return_risk(current_rentals(raw.withColumn(DELAY, F.lit(None).cast("double")))).collect()
    assert on_time and all(0 < r.probability < 0.05 for r in on_time)
    assert late_risk.late_return_risk(current_rentals(raw.where("false"))).count() == 0
    assert all(0 <= r.probability <= 1 for r in J.late_return_risk(spark, data_dir("odd")).collect())
