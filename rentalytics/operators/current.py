"""Reduce raw export rows to current rentals.

An export may deliver a rental several times: repeated loads of the same file
and later revisions. The current version of a rental is its row with the
latest ``loaded_at``; rows equal in ``rental_id`` and ``loaded_at`` are
identical, so any one of them stands for the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DELAY, GAP, segment

ROWS_PER_TASK = 100_000
# With more partitions than this, Spark sorts the rows of a task in memory to deal them out.
MOST_TASKS = 200


def dealt_by(rows: DataFrame, key: str) -> DataFrame:
    """The rows dealt out by ``key``, to as many tasks as their number asks for.

    Left to itself, Spark first sorts or reduces all rows of a file split, and then joins
    partitions until they have a certain size in bytes. Exports compress well, so one
    task would hold many millions of rows.
    """
    return rows.repartition(min(MOST_TASKS, 1 + rows.count() // ROWS_PER_TASK), key)


def current_rentals(raw: DataFrame, key: str = "rental_id",
                    version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    The key is a rental id and holds only a handful of versions, so no shuffle
    partition can be hot.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (dealt_by(raw, key).withColumn("_version_rank", F.row_number().over(w))
               .where(F.col("_version_rank") == 1)
               .drop("_version_rank"))


def rental_view(current: DataFrame) -> DataFrame:
    """The columns the delay analyses read, with the normalised segment."""
    return current.select(
        "rental_id", "car_id", segment("checkin_type").alias("segment"), DELAY, GAP)
