"""Tables of text, free column names, and per-worker caches."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rentalytics.session import stored


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def runs_in_workers(module: str) -> None:
    """Ship a module's functions by value, so that workers need only installed libraries."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def worker_cache() -> dict:
    """A dictionary that outlives a task: Spark reuses Python workers for later tasks."""
    return vars(sys.modules["__main__"]).setdefault("_rentalytics_cache", {})


runs_in_workers(__name__)
