"""Streams over files written by the tests: restarts from the checkpoint,
replayed and out-of-order loads, and stream-equals-batch scoring."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rentalytics.operators import registry as R
from rentalytics.operators import scoring as S
from rentalytics.plans import stream_jobs as J
from rentalytics.sources import landing
from rentalytics.sources.tables import (PRICE_REQUESTS_SCHEMA, RENTALS_SCHEMA, read_model_registry,
                                        read_price_requests, read_rentals)
from rentalytics.streaming import rentals as RS
from rentalytics.streaming import requests as QS

from .helpers import assert_frames_match, assert_matches_sql, data_dir


def _write_loads(df, folder, key, parts):
    """Split rows into ``parts`` files ordered by ``key`` (a sequence of loads)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(key)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/load-{p:02d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, src_paths, stage_dir, upto):
    """Expose the first ``upto`` loads to the stream's input folder."""
    for i, p in enumerate(src_paths[:upto]):
        files = spark.read.parquet(p).inputFiles()
        for f in files:
            import shutil
            shutil.copy(f.replace("file://", ""), f"{stage_dir}/load-{i:02d}.parquet")


def test_rentals_stream_restarts_and_ignores_replays(spark):
    tables = data_dir("sf0.01")
    raw = read_rentals(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-rentals-")
    loads = _write_loads(raw, f"{work}/loads", "loaded_at", 4)
    source = tempfile.mkdtemp(prefix="source-", dir=work)
    stream = spark.readStream.schema(RENTALS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    # First run sees two loads, then stops.
    _stage(spark, loads, source, 2)
    RS.start_rental_versions(stream, f"{work}/versions", f"{work}/ckpt").awaitTermination()
    first = RS.read_versions(spark, f"{work}/versions").count()
    assert first > 0
    # Restart: the remaining loads arrive, plus a replay of the first load.
    _stage(spark, loads, source, 4)
    import shutil
    shutil.copy(spark.read.parquet(loads[0]).inputFiles()[0].replace("file://", ""),
                f"{source}/replay-of-load-00.parquet")
    RS.start_rental_versions(stream, f"{work}/versions", f"{work}/ckpt").awaitTermination()
    versions = RS.read_versions(spark, f"{work}/versions")
    current = RS.current_state(versions)
    assert_matches_sql(current, J.RENTALS_CURRENT_STATE_UPSERT_SQL, tables)
    assert_matches_sql(RS.delay_figures(current), J.DELAY_OVERVIEW_STREAM_SQL, tables)


def test_rentals_merge_order_does_not_matter(spark):
    tables = data_dir("odd")
    raw = read_rentals(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-order-")
    loads = _write_loads(raw, f"{work}/loads", "loaded_at", 3)
    source = tempfile.mkdtemp(prefix="source-", dir=work)
    reversed_loads = list(reversed(loads))
    stream = spark.readStream.schema(RENTALS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    _stage(spark, reversed_loads, source, 3)
    RS.start_rental_versions(stream, f"{work}/versions", f"{work}/ckpt").awaitTermination()
    current = RS.current_state(RS.read_versions(spark, f"{work}/versions"))
    assert_matches_sql(current, J.RENTALS_CURRENT_STATE_UPSERT_SQL, tables)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_registered_stream_jobs_match_reference(spark, dataset):
    tables = data_dir(dataset)
    assert_matches_sql(J.delay_overview_stream(spark, tables), J.DELAY_OVERVIEW_STREAM_SQL, tables)
    assert_matches_sql(J.request_retry_dedup(spark, tables), J.REQUEST_RETRY_DEDUP_SQL, tables)


def test_retry_dedup_and_pricing_restart_without_loss_or_repeats(spark):
    tables = data_dir("sf0.01")
    requests = read_price_requests(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-requests-")
    loads = _write_loads(requests, f"{work}/loads", "received_at", 3)
    source = tempfile.mkdtemp(prefix="source-", dir=work)
    _, package = R.fetch_production(read_model_registry(spark, tables))
    stream = spark.readStream.schema(PRICE_REQUESTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    _stage(spark, loads, source, 1)
    QS.start_pricing(stream, package, f"{work}/priced", f"{work}/ckpt").awaitTermination()
    QS.start_receipts(stream, f"{work}/receipts", f"{work}/ckpt2").awaitTermination()
    _stage(spark, loads, source, 3)
    QS.start_pricing(stream, package, f"{work}/priced", f"{work}/ckpt").awaitTermination()
    QS.start_receipts(stream, f"{work}/receipts", f"{work}/ckpt2").awaitTermination()
    priced = QS.read_priced(spark, f"{work}/priced")
    assert priced.count() == priced.select("request_id").distinct().count()
    batch = S.price_calls(S.first_receipts(requests), package)
    assert_frames_match(priced.toPandas(), batch.toPandas())
    summary = QS.retry_summary(QS.read_receipts(spark, f"{work}/receipts"))
    assert_matches_sql(summary, J.REQUEST_RETRY_DEDUP_SQL, tables)


def test_a_batch_that_was_partly_written_is_whole_after_its_replay(spark):
    """As after the loss of the driver during a commit: only one of the batch's files is in place."""
    tables = data_dir("sf0.001")
    calls = QS.call_receipts(read_price_requests(spark, tables)).repartition(4).persist()
    rentals = RS.latest_versions(read_rentals(spark, tables)).repartition(4).persist()
    work = tempfile.mkdtemp(prefix="stream-replay-")
    for rows, name in ((calls, "receipts"), (rentals, "versions")):
        landing.append_batch(rows.where(F.spark_partition_id() == 0), f"{work}/{name}", 7)
        for _ in range(2):  # the replay, and a second one of the now complete batch
            landing.append_batch(rows, f"{work}/{name}", 7)
    assert_matches_sql(QS.retry_summary(QS.read_receipts(spark, f"{work}/receipts")), J.REQUEST_RETRY_DEDUP_SQL, tables)
    current = RS.current_state(RS.read_versions(spark, f"{work}/versions"))
    assert_matches_sql(current, J.RENTALS_CURRENT_STATE_UPSERT_SQL, tables)
