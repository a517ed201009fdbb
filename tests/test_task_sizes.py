"""Work is dealt out by the number of rows, so that no task grows with the whole table."""

import pytest

from rentalytics.operators import current
from rentalytics.plans import delay_jobs, ingest_jobs, stream_jobs
from rentalytics.sources import landing
from rentalytics.sources.csv_io import write_csv
from rentalytics.sources.tables import CAR_LISTINGS_SCHEMA, RENTALS_SCHEMA, read_rentals
from rentalytics.streaming import rentals as streamed

DEALT = "Exchange hashpartitioning(rental_id#"


@pytest.fixture
def tables(spark, tmp_path):
    """Fifty rentals, each loaded twice, made up for the test."""
    kinds = [f.dataType.simpleString() for f in RENTALS_SCHEMA]
    values = ["id % 50", "id % 7", "'mobile'", "'ended'", "id", "null", "null", "'a.xlsx'",
              "timestamp'2026-01-01' + make_dt_interval(0, 0, id)"]
    spark.range(100).selectExpr(*[f"cast({v} as {k}) as {f.name}" for v, k, f in zip(values, kinds, RENTALS_SCHEMA)]) \
        .write.parquet(f"{tmp_path}/rentals.parquet")
    return str(tmp_path)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(current, "ROWS_PER_TASK", 10)


def dealt_to(df) -> set[str]:
    """The numbers of tasks that rows are dealt to by rental, and how they came about."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {line.split(DEALT)[1].split(", ", 1)[1].split(", [")[0] for line in plan.splitlines() if DEALT in line}


def test_preview_deals_rentals_by_their_number(spark, tables, small_tasks):
    found = delay_jobs.rental_preview(spark, tables)
    assert dealt_to(found) == {"11), REPARTITION_BY_NUM"}
    assert [(r.rental_id, r.delay_at_checkout_in_minutes) for r in found.collect()] == [(i, i + 50) for i in range(10)]


def test_load_audit_deals_rentals_once(spark, tables, small_tasks):
    found = delay_jobs.rental_load_audit(spark, tables)
    assert dealt_to(found) == {"11), REPARTITION_BY_NUM"}
    assert found.first()[1:6] == (100, 50, 0, 50, 50)


def test_streamed_figures_deal_versions_by_their_number(spark, tables, small_tasks):
    assert dealt_to(streamed.latest_versions(read_rentals(spark, tables))) == {"11), REPARTITION_BY_NUM"}
    assert stream_jobs.delay_overview_stream(spark, tables).first().total_rentals == 50


def test_merged_state_deals_versions_by_their_number(spark, tables, small_tasks):
    versions = stream_jobs._rental_versions(spark, tables, "task-sizes")
    state = streamed.current_state(versions)
    assert dealt_to(state) == {"6), REPARTITION_BY_NUM"}
    assert sorted(r.delay_at_checkout_in_minutes for r in state.collect()) == list(range(50, 100))


def test_landing_deals_rentals_by_their_number(spark, tables, small_tasks, monkeypatch, tmp_path):
    landed, append = [], landing.append_new
    monkeypatch.setattr(landing, "append_new", lambda df, *a: landed.append(df) or append(df, *a))
    assert ingest_jobs.rentals_ingest_to(spark, tables, f"{tmp_path}/landed").count() == 100
    assert [dealt_to(df) for df in landed] == [{"11), REPARTITION_BY_NUM"}] * 2


def test_the_task_that_writes_a_csv_file_does_nothing_else(spark, tmp_path, monkeypatch):
    values = {"bigint": "id", "string": "'x'", "boolean": "true"}
    spark.range(9).selectExpr(*[f"{values[f.dataType.simpleString()]} as {f.name}" for f in CAR_LISTINGS_SCHEMA]) \
        .write.parquet(f"{tmp_path}/car_listings.parquet")
    frames = []
    monkeypatch.setattr(ingest_jobs, "write_csv", lambda df, *a, **k: frames.append(df) or write_csv(df, *a, **k))
    assert ingest_jobs.listings_csv_roundtrip(spark, str(tmp_path), f"{tmp_path}/out").count() == 9
    assert "Exchange SinglePartition, REPARTITION_BY_NUM" in frames[0]._jdf.queryExecution().executedPlan().toString()
