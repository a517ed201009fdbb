"""How likely a rental is to come back late, from what is known before it ends.

A logistic regression over the check-in segment, the planned gap, how the car's previous
rental ended and how often the car comes back late. It learns from training
rentals only, and what it knows of a car or a previous rental comes from training rentals
too. A training rental's own outcome is never part of its car's record: records leave out
the tenth of the rentals that it belongs to.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import GAP, is_late, md5_bucket, segment
from ..session import stored
from .features import is_test_row

RECORDS = 10          # parts of the training rentals, each judged by the record of the others
PRIOR_RENTALS = 20.0  # rentals at the overall rate that every car's record starts with
FEATURES = ("gap_known", "gap_hours", "previous_known", "previous_late", "car_rate")


def known_before_return(current: DataFrame) -> DataFrame:
    """One row per current rental: id, ``late``, ``test`` and what is known before its end.

    Outcomes of test rentals reach no column but their own ``late``.
    """
    rows = current.select("rental_id", "car_id", "previous_ended_rental_id", F.coalesce(segment(), F.lit("none")).alias("segment"),
                          GAP, is_late().alias("late"), is_test_row(F.col("rental_id")).alias("test"),
                          md5_bucket(F.col("rental_id"), "records", RECORDS).alias("part"))
    rows = stored(rows, "late-return-risk")
    train = rows.where("NOT test").select("rental_id", "car_id", "part", F.col("late").cast("double").alias("was_late"))
    rate = F.coalesce(F.lit(train.agg(F.avg("was_late")).first()[0]), F.lit(0.0))
    # One row per car, with what each part adds to its record.
    parts = [F.struct(F.count_if(F.col("part") == i).alias("n"),
                      F.coalesce(F.sum(F.when(F.col("part") == i, F.col("was_late"))), F.lit(0.0)).alias("late"))
             for i in range(RECORDS)]
    cars = train.groupBy("car_id").agg(F.count(F.lit(1)).alias("rentals"), F.sum("was_late").alias("lates"),
                                       F.array(*parts).alias("parts"))
    before = train.select(F.col("rental_id").alias("previous_ended_rental_id"), F.col("was_late").alias("before"))
    own = F.when(~F.col("test"), F.get("parts", F.col("part")))
    seen = F.coalesce(F.col("rentals") - F.coalesce(own["n"], F.lit(0)), F.lit(0))
    late = F.coalesce(F.col("lates") - F.coalesce(own["late"], F.lit(0.0)), F.lit(0.0))
    return (rows.join(cars, "car_id", "left").join(before, "previous_ended_rental_id", "left").select(
        "rental_id", "late", "test", "segment", F.col(GAP).isNotNull().cast("double").alias("gap_known"),
        (F.coalesce(GAP, F.lit(0.0)) / 60).alias("gap_hours"), F.col("before").isNotNull().cast("double").alias("previous_known"),
        F.coalesce("before", F.lit(0.0)).alias("previous_late"),
        ((late + rate * PRIOR_RENTALS) / (seen + PRIOR_RENTALS)).alias("car_rate")))


def late_return_risk(current: DataFrame) -> DataFrame:
    """``(rental_id, late, probability)`` for every test rental.

    Where the training rentals are all late or all on time, or there are none, every
    probability is their share of late ones, with one more of each kind.
    """
    rows = stored(known_before_return(current), "late-return-risk")
    train, test = rows.where("NOT test").withColumn("label", F.col("late").cast("double")), rows.where("test")
    n, late = train.agg(F.count(F.lit(1)), F.coalesce(F.count_if("late"), F.lit(0))).first()
    if late in (0, n):
        return test.select("rental_id", "late", F.lit((late + 1) / (n + 2)).alias("probability"))
    model = Pipeline(stages=[
        StringIndexer(inputCol="segment", outputCol="segment_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="segment_index", outputCol="segment_vector"),
        VectorAssembler(inputCols=["segment_vector", *FEATURES], outputCol="features"),
        LogisticRegression(maxIter=50, probabilityCol="probabilities"),
    ]).fit(train)
    return model.transform(test).select("rental_id", "late", vector_to_array("probabilities")[1].alias("probability"))
