"""File round trips, landing jobs and the delay report."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentalytics.plans import delay_jobs as D
from rentalytics.plans import ingest_jobs as I
from rentalytics.sources.tables import read_car_listings, read_rentals

from .helpers import assert_matches_sql, data_dir


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sweep_csv_export_round_trip(spark, dataset):
    tables = data_dir(dataset)
    out = _fresh("sweep-")
    back = D.sweep_csv_export(spark, tables, f"{out}/run")
    assert_matches_sql(back, D.SWEEP_CSV_EXPORT_SQL, tables)
    files = [f for f in os.listdir(f"{out}/run/sweep") if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{out}/run/sweep/{files[0]}") as fh:
        assert fh.readline().strip() == ("threshold_min,threshold_h,blocked,blocked_pct,"
                                         "solved,solved_pct,ratio")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_delay_policy_report(spark, dataset):
    tables = data_dir(dataset)
    report = D.delay_policy_report(spark, tables, f"{_fresh('report-')}/run")
    assert_matches_sql(report, D.DELAY_POLICY_REPORT_SQL, tables)
    rows = sorted(report.collect(), key=lambda r: r.threshold_min)
    assert sum(r.is_best for r in rows) == 1
    for a, b in zip(rows, rows[1:]):
        assert a.blocked <= b.blocked and a.solved <= b.solved
    assert all(r.solved <= r.blocked for r in rows)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rentals_ingest_is_idempotent(spark, dataset):
    tables = data_dir(dataset)
    target = f"{_fresh('land-')}/rentals"
    first = I.rentals_ingest_to(spark, tables, target)
    assert_matches_sql(first, I.RENTALS_INGEST_SQL, tables)
    n = first.count()
    again = I.rentals_ingest_to(spark, tables, target)
    assert again.count() == n
    quarantined = spark.read.parquet(f"{target}/quarantine")
    raw = read_rentals(spark, tables)
    distinct_keys = raw.select("rental_id", "loaded_at").distinct().count()
    assert n + quarantined.select("rental_id", "loaded_at").distinct().count() == distinct_keys


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_car_listings_ingest_is_idempotent(spark, dataset):
    tables = data_dir(dataset)
    target = f"{_fresh('land-')}/listings"
    first = I.car_listings_ingest_to(spark, tables, target)
    assert_matches_sql(first, I.CAR_LISTINGS_INGEST_SQL, tables)
    assert I.car_listings_ingest_to(spark, tables, target).count() == first.count()
    reasons = {r.reject_reason for r in spark.read.parquet(f"{target}/quarantine").collect()}
    assert reasons <= {"negative_mileage", "non_positive_engine_power", "non_positive_price"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_listings_csv_round_trip(spark, dataset):
    tables = data_dir(dataset)
    out = f"{_fresh('csv-')}/run"
    back = I.listings_csv_roundtrip(spark, tables, out)
    assert back.schema == read_car_listings(spark, tables).schema
    assert_matches_sql(back, I.LISTINGS_CSV_ROUNDTRIP_SQL, tables)
    files = [f for f in os.listdir(f"{out}/listings") if f.endswith(".csv")]
    with open(f"{out}/listings/{files[0]}") as fh:
        header = fh.readline()
        assert header.startswith(",brand,") or header.startswith('"",brand,')
        body = fh.read(5000)
        assert "True" in body and "False" in body and "true" not in body


def test_csv_reader_handles_na_tokens(spark):
    from rentalytics.sources.csv_io import read_csv
    from rentalytics.sources.tables import CAR_LISTINGS_SCHEMA
    folder = _fresh("na-")
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write(",brand,mileage,engine_power,fuel,paint_color,car_type,private_parking_available,"
                 "has_gps,has_air_conditioning,automatic_car,has_connect,has_speed_regulator,"
                 "winter_tires,rental_price_per_day\n")
        fh.write("7,Zorvel,NA,120,diesel,,suv,True,False,True,False,NA,True,False,101\n")
    row = read_csv(spark, folder, CAR_LISTINGS_SCHEMA).collect()[0]
    assert row.row_id == 7 and row.mileage is None and row.paint_color is None
    assert row.private_parking_available is True and row.has_gps is False and row.has_connect is None
    assert row.rental_price_per_day == 101


def test_dashboard_refresh_sections(spark):
    tables = data_dir("sf0.01")
    figures = D.delay_dashboard_refresh(spark, tables, segments=["connect"], scope="connect", t=60)
    sections = {r.section for r in figures.select("section").distinct().collect()}
    assert sections == {"headline", "segments", "histogram", "threshold", "sweep"}
    hist_n = figures.where((F.col("section") == "histogram") & (F.col("metric") == "n")) \
                    .agg(F.sum("value")).collect()[0][0]
    overview = D.delay_overview(spark, tables)
    assert hist_n > 0 and hist_n <= overview.collect()[0].total_rentals


def test_csv_keeps_blanks_and_line_breaks(spark):
    from rentalytics.sources.csv_io import read_csv, write_csv
    rows = [(1, "  "), (2, " NA "), (3, "two\nlines"), (4, "a, b"), (5, None)]
    frame = spark.createDataFrame(rows, "id long, brand string")
    folder = write_csv(frame, f"{_fresh('csv-')}/run")
    assert sorted(tuple(r) for r in read_csv(spark, folder, frame.schema).collect()) == rows
