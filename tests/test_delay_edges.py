"""Delay operators on small hand-built tables (made-up rentals)."""

import pytest

from rentalytics.operators import delays as D
from rentalytics.operators.profiling import distinct_values, preview

SCHEMA = ("rental_id long, car_id long, segment string, delay_at_checkout_in_minutes double, "
          "time_delta_with_previous_rental_in_minutes double")

# rental_id, segment, delay, gap: conflict not blocked at exactly 30; delay equal
# to gap; null delay; zero delay; a long delay "solved" at 30; a segment with
# no late rental; both missing; no segment.
EDGES = [(1, "mobile", 45.0, 30.0), (2, "mobile", 30.0, 30.0), (3, "mobile", None, 0.0),
         (4, "mobile", 0.0, None), (5, "mobile", 500.0, 0.0), (6, "connect", -10.0, 120.0),
         (7, "connect", None, None), (8, None, 15.0, None)]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame([(r, 100 + r, s, d, g) for r, s, d, g in EDGES], SCHEMA)


def test_overview_counts_null_delay_as_on_time(edges):
    r = D.delay_overview(edges).collect()[0]
    assert (r.total_rentals, r.late_rentals, r.on_time_rentals) == (8, 4, 4)
    assert r.mean_late_delay_min == 147.5 and r.median_late_delay_min == 37.5
    assert r.max_delay_min == 500.0 and r.late_pct == 50.0


def test_segments_without_late_rentals_get_zero(edges):
    rows = {r.segment: r for r in D.lateness_by_segment(edges).collect()}
    assert set(rows) == {"mobile", "connect"}
    assert (rows["mobile"].total, rows["mobile"].late, rows["mobile"].median_late_delay_min) == (5, 3, 45.0)
    assert (rows["connect"].total, rows["connect"].late) == (2, 0)
    assert rows["connect"].mean_late_delay_min == 0.0 and rows["connect"].median_late_delay_min == 0.0
    worst = D.worst_segment(D.lateness_by_segment(edges)).collect()[0]
    assert worst.segment == "mobile"


def test_conflicts_and_strict_thresholds(edges):
    s = D.conflict_summary(edges).collect()[0]
    assert (s.consecutive_rentals, s.conflicts) == (5, 2)
    sweep = {r.threshold_min: (r.blocked, r.solved) for r in D.threshold_sweep(edges).collect()}
    assert sweep[0] == (0, 0) and sweep[30] == (2, 1)
    assert sweep[60] == (4, 2) and sweep[120] == (4, 2)
    assert all(sweep[t] == (5, 2) for t in (180, 240, 360, 480, 720))
    best = D.best_threshold(D.threshold_tradeoff(edges)).collect()[0]
    assert best.threshold_min == 60
    flags = {r.rental_id: r.is_problematic for r in D.flag_conflicts(edges).collect()}
    assert flags == {1: True, 2: False, 3: False, 5: True, 6: False}


def test_empty_scope_gives_rows_of_zeros(spark, edges):
    only_mobile = D.apply_scope(edges, "mobile")
    rows = D.threshold_sweep(only_mobile, scope="connect").collect()
    assert len(rows) == 9
    assert all(r.blocked == 0 and r.solved == 0 and r.blocked_pct == 0.0 and r.solved_pct == 0.0
               for r in rows)
    by_scope = D.threshold_sweep_by_scope(only_mobile).collect()
    assert {r.scope for r in by_scope} == {"all", "connect", "mobile"}
    assert all(r.blocked == 0 for r in by_scope if r.scope == "connect")


def test_segment_filter_lists(edges):
    assert D.filter_segments(edges, []).count() == 8
    assert {r.rental_id for r in D.filter_segments(edges, [" Connect "]).collect()} == {6, 7}
    assert {r.rental_id for r in D.filter_segments(edges, [None]).collect()} == {8}
    assert distinct_values(edges, "segment").count() == 2
    assert distinct_values(edges, "segment", dropna=False).count() == 3
    assert [r.rental_id for r in preview(edges, ["rental_id"], 3).collect()] == [1, 2, 3]


def test_published_counts(spark):
    """A table built to have the published counts: 21,310 rentals, 44.1% late,
    8.6% consecutive, 14.67% conflicts, 15.2%/50.4% at 30 minutes,
    36.2%/83.0% at 120, best threshold 30."""
    spec = [(136, 10.0, 0.0), (143, -5.0, 0.0), (88, 100.0, 60.0), (299, -5.0, 60.0),
            (46, 700.0, 600.0), (1129, -5.0, 600.0), (9134, 53.0, None), (10335, None, None)]
    rows, rid = [], 0
    for copies, delay, gap in spec:
        for _ in range(copies):
            rid += 1
            rows.append((rid, 1, "mobile", delay, gap))
    df = spark.createDataFrame(rows, SCHEMA)
    o = D.delay_overview(df).collect()[0]
    assert o.total_rentals == 21310 and round(o.late_pct, 1) == 44.1
    c = D.consecutive_share(df).collect()[0]
    assert round(c.consecutive_pct, 1) == 8.6
    k = D.conflict_summary(df).collect()[0]
    assert round(k.conflict_pct, 2) == 14.67
    sweep = {r.threshold_min: r for r in D.threshold_tradeoff(df).collect()}
    assert (round(sweep[30].blocked_pct, 1), round(sweep[30].solved_pct, 1)) == (15.2, 50.4)
    assert (round(sweep[120].blocked_pct, 1), round(sweep[120].solved_pct, 1)) == (36.2, 83.0)
    assert D.best_threshold(D.threshold_tradeoff(df)).collect()[0].threshold_min == 30
