"""Chains of conflicts: late returns of a car that run on into its next rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DELAY, GAP, is_conflict
from ..session import stored
from .components import component_labels


def conflict_chains(current: DataFrame) -> DataFrame:
    """One row per chain of conflicts among current rentals.

    Two conflicts belong together if one follows the other directly on the same car.
    A chain holds all that are joined so, directly or through others, however many; a
    conflict without neighbours is a chain of one.
    """
    conflicts = stored(current.where(is_conflict()).select("rental_id", "car_id", "previous_ended_rental_id", DELAY, GAP),
                       "conflict-chains")
    earlier = conflicts.select(F.col("rental_id").alias("a"), F.col("car_id").alias("of_car"))
    links = conflicts.join(earlier, (F.col("previous_ended_rental_id") == F.col("a"))
                           & (F.col("car_id") == F.col("of_car"))).select("a", F.col("rental_id").alias("b"))
    chains = component_labels(links)
    # A component's label is its smallest rental.
    return (conflicts.join(chains, F.col("rental_id") == F.col("node"), "left")
            .groupBy(F.coalesce("label", "rental_id").alias("first_rental_id"))
            .agg(F.first("car_id").alias("car_id"), F.max("rental_id").alias("last_rental_id"),
                 F.count(F.lit(1)).alias("rentals"), F.sum(DELAY).alias("total_delay_min"),
                 F.max(F.col(DELAY) - F.col(GAP)).alias("max_overrun_min"))
            .select("car_id", "first_rental_id", "last_rental_id", "rentals", "total_delay_min", "max_overrun_min"))
