"""Booking jobs against reference SQL, a plain replay and the laws of the price model."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rentalytics.operators import agreed_prices as A
from rentalytics.operators import bookings as B
from rentalytics.operators.features import is_test_row
from rentalytics.plans import booking_jobs as J
from rentalytics.sources.tables import BOOKINGS_SCHEMA, read_bookings, read_car_listings

from .helpers import assert_matches_sql, data_dir

CASES = [
    (J.delay_export_build, J.DELAY_EXPORT_BUILD_SQL),
    (J.next_customer_impact, J.NEXT_CUSTOMER_IMPACT_SQL),
    (J.listing_price_review, J.LISTING_PRICE_REVIEW_SQL),
    (J.price_model_decay, J.PRICE_MODEL_DECAY_SQL),
]
NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, dataset):
    tables = data_dir(dataset)
    assert_matches_sql(job(spark, tables), sql, tables, rel=1e-8, abs_=1e-8)


def booking(id, start, end, car=1, state="ended", booked=0, returned=None, picked_up=None, price=24):
    """A made-up booking; times are minutes after noon."""
    def at(m):
        return None if m is None else NOON + timedelta(minutes=m)
    return id, car, " Mobile", state, at(booked), at(start), at(end), at(picked_up), at(returned), price


def table(spark, *rows):
    return spark.createDataFrame(rows, BOOKINGS_SCHEMA)


def plain_replay(rows, gap):
    """All rentals decided one by one, each compared with every accepted one of its car."""
    gap, kept, refused = timedelta(minutes=gap), defaultdict(list), []
    for r in sorted((r for r in rows if r.state == "ended"), key=lambda r: (r.booked_at, r.booking_id)):
        near = any(o.planned_start < r.planned_end + gap and r.planned_start < o.planned_end + gap for o in kept[r.listing_row_id])
        (refused if near else kept[r.listing_row_id]).append(r)
    late = sum(any(o.returned_at and o.planned_end <= r.planned_start < o.returned_at for o in car) for car in kept.values() for r in car)
    lost = sum(r.daily_price * (r.planned_end - r.planned_start) / timedelta(days=1) for r in refused)
    return sum(map(len, kept.values())), len(refused), late, pytest.approx(lost)


def replayed(bookings):
    return {r.threshold_min: (r.accepted, r.refused, r.late_handovers, r.lost_revenue) for r in B.minimum_gap_replay(bookings).collect()}


def test_replay_equals_deciding_one_by_one(spark):
    bookings = read_bookings(spark, data_dir("sf0.01"))
    rows = bookings.collect()
    got = replayed(bookings)
    assert got == {t: plain_replay(rows, t) for t in B.PUBLISHED_THRESHOLDS}
    assert got[720][1] > got[0][1]


def test_replay_of_a_busy_car_and_a_return_days_late(spark):
    """One car without a free half day; the first rental comes back three days late."""
    busy = [booking(i, i * 100, i * 100 + 70, booked=(i * 37) % 50, returned=4400 if i == 0 else None) for i in range(50)]
    bookings = table(spark, *busy, booking(90, 0, 70, state="canceled"), booking(91, 0, 70, car=2))
    assert replayed(bookings) == {t: plain_replay(bookings.collect(), t) for t in B.PUBLISHED_THRESHOLDS}


def test_replay_of_no_bookings(spark):
    assert replayed(table(spark)) == {t: (0, 0, 0, 0.0) for t in B.PUBLISHED_THRESHOLDS}


def test_previous_rental_at_the_limits(spark):
    rows = table(spark, booking(1, -200, 0, returned=15), booking(2, -300, 0, state="canceled"),
                 booking(3, 0, 60), booking(4, 780, 800), booking(5, 1521, 1600), booking(6, 20, 50, car=2))
    got = {r.rental_id: tuple(r)[4:] for r in B.delay_export(rows).collect()}
    assert got == {1: (15.0, None, None), 2: (None, None, None), 3: (None, 1, 0.0), 4: (None, 3, 720.0),
                   5: (None, None, None), 6: (None, None, None)}


def test_wait_of_the_next_customer(spark):
    rows = table(spark, booking(1, -200, 0, returned=45), booking(2, 15, 60, picked_up=50), booking(3, 15, 60, state="canceled"),
                 booking(4, 45, 90, picked_up=40), booking(5, 46, 90))
    got = {r.overrun_from_min: tuple(r)[1:] for r in B.next_customer_impact(rows).collect()}
    assert got == {30: (2, 1, 50.0, 35.0), -1: (2, 0, 0.0, 0.0)}
    assert B.next_customer_impact(table(spark)).count() == 0


@pytest.fixture(scope="module")
def seasonal(spark):
    return {r.booking_id: r for r in J.seasonal_price_model(spark, data_dir("sf0.1")).collect()}


def test_seasonal_prices_follow_the_months(spark, seasonal):
    bookings = read_bookings(spark, data_dir("sf0.1"))
    cars = A.described(read_car_listings(spark, data_dir("sf0.1"))).select(F.col("row_id").alias("listing_row_id"))
    rows = bookings.join(cars, "listing_row_id").select("booking_id", "daily_price", is_test_row(F.col("booking_id")).alias("test"),
                                                        F.month("booked_at").alias("month")).collect()
    assert seasonal.keys() == {r.booking_id for r in rows if r.test}
    train = [r.daily_price for r in rows if not r.test]
    mean = sum(train) / len(train)
    error = sum((r.actual - r.predicted) ** 2 for r in seasonal.values())
    assert error < 0.8 * sum((r.actual - mean) ** 2 for r in seasonal.values())
    for month in range(1, 13):
        own = [seasonal[r.booking_id] for r in rows if r.test and r.month == month]
        if len(own) >= 1000:
            assert sum(r.predicted for r in own) == pytest.approx(sum(r.actual for r in own), rel=0.03)


def test_held_out_prices_change_no_prediction(spark):
    bookings, listings = (read(spark, data_dir("sf0.01")) for read in (read_bookings, read_car_listings))
    changed = bookings.withColumn("daily_price", F.when(is_test_row(F.col("booking_id")), F.lit(9999)).otherwise(F.col("daily_price")))
    first, again = ({r.booking_id: r.predicted for r in A.seasonal_prices(b, listings).collect()} for b in (bookings, changed))
    assert first and first == pytest.approx(again)
    assert A.seasonal_prices(bookings.where("false"), listings).count() == 0
