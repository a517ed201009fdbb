"""Tables as folders of part files, loads in any order, other time zones and wide-ranging inputs."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentalytics.functions.json_vectors import parsed
from rentalytics.operators import registry as R
from rentalytics.plans import feature_jobs, stream_jobs as J
from rentalytics.sources.landing import land_rentals
from rentalytics.sources.tables import (PRICE_REQUESTS_SCHEMA, read_car_listings, read_model_registry,
                                        read_price_requests, read_rentals)
from rentalytics.streaming import requests as QS

from .helpers import assert_matches_sql, data_dir


@pytest.fixture(scope="module")
def folder_tables(spark):
    out = tempfile.mkdtemp(prefix="folder-tables-")
    for name, read in (("rentals", read_rentals), ("price_requests", read_price_requests),
                       ("model_registry", read_model_registry)):
        read(spark, data_dir("sf0.001")).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_streams_read_tables_that_are_folders(spark, folder_tables):
    tables = data_dir("sf0.001")
    assert_matches_sql(J.delay_overview_stream(spark, folder_tables), J.DELAY_OVERVIEW_STREAM_SQL, tables)
    assert_matches_sql(J.rentals_current_state_upsert(spark, folder_tables), J.RENTALS_CURRENT_STATE_UPSERT_SQL, tables)
    assert_matches_sql(J.request_retry_dedup(spark, folder_tables), J.REQUEST_RETRY_DEDUP_SQL, tables)
    calls = read_price_requests(spark, tables).select("request_id").distinct().count()
    assert J.price_scoring_stream(spark, folder_tables).count() == calls


def test_calls_that_arrive_newest_first_are_all_priced_once(spark):
    tables = data_dir("sf0.001")
    rows = read_price_requests(spark, tables).orderBy(F.desc("received_at")).toPandas()
    work = tempfile.mkdtemp(prefix="newest-first-")
    os.makedirs(f"{work}/in")
    for i, part in enumerate(np.array_split(np.arange(len(rows)), 3)):
        path = f"{work}/in/{i}.parquet"
        rows.iloc[part].astype({"received_at": "datetime64[us]", "sent_at": "datetime64[us]"}).to_parquet(path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    _, package = R.fetch_production(read_model_registry(spark, tables))
    stream = spark.readStream.schema(PRICE_REQUESTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    for checkpoint in ("a", "b"):  # the second run replays everything
        QS.start_pricing(stream, package, f"{work}/priced", f"{work}/{checkpoint}").awaitTermination()
        found = QS.read_priced(spark, f"{work}/priced").select("request_id", "received_at").toPandas()
        assert sorted(found["request_id"]) == sorted(set(rows["request_id"].tolist()))
        first = rows.groupby("request_id")["received_at"].min()
        assert (found.set_index("request_id")["received_at"].sort_index() == first.sort_index()).all()


def test_a_call_is_priced_for_its_first_receipt_even_if_a_retry_arrives_before(spark):
    tables, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="retry-first-")
    os.makedirs(f"{work}/in")
    call = read_price_requests(spark, tables).orderBy("received_at").limit(1).toPandas()
    call = call.astype({"received_at": "datetime64[us]", "sent_at": "datetime64[us]"})
    first = call["received_at"].iloc[0]
    for i, minutes in enumerate((5, 0, 3)):
        path = f"{work}/in/{i}.parquet"
        call.assign(received_at=first + np.timedelta64(minutes, "m")).to_parquet(path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    _, package = R.fetch_production(read_model_registry(spark, tables))
    stream = spark.readStream.schema(PRICE_REQUESTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    QS.start_pricing(stream, package, f"{work}/priced", f"{work}/checkpoint").awaitTermination()
    assert QS.read_priced(spark, f"{work}/priced").toPandas()["received_at"].tolist() == [first]


def test_landing_again_in_another_time_zone_adds_nothing(spark):
    target = f"{tempfile.mkdtemp(prefix='zones-')}/t"
    raw = read_rentals(spark, data_dir("sf0.001"))
    n = land_rentals(raw, target).count()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert land_rentals(raw, target).count() == n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_landing_when_every_row_is_rejected(spark):
    target = f"{tempfile.mkdtemp(prefix='rejected-')}/t"
    raw = read_rentals(spark, data_dir("sf0.001")).withColumn("state", F.lit("unknown"))
    assert land_rentals(raw, target).count() == 0
    assert land_rentals(raw, target).count() == 0


def test_a_body_is_exactly_one_json_value(spark):
    # Made-up bodies; only the first three are whole.
    bodies = ['{"input": [[1, 2]]}', ' {"a": null} ', "[1]", '{"input": [[1]]} trailing', "{} {}", "{}, 1", '{"input": [[1', "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(parsed().isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True] * 3 + [False] * 6


def test_label_column_is_found_by_its_name(spark):
    out = tempfile.mkdtemp(prefix="label-")
    source = read_car_listings(spark, data_dir("sf0.001"))
    source.withColumnRenamed("rental_price_per_day", "Price_EUR").write.parquet(f"{out}/car_listings.parquet")
    assert feature_jobs.training_frame(spark, out).count() == feature_jobs.training_frame(
        spark, data_dir("sf0.001")).count() > 0
