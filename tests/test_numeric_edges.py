"""Numeric operators on small hand-built tables (made-up values)."""

import math

import numpy as np
from pyspark.sql import functions as F

from rentalytics.operators import features as X
from rentalytics.operators.profiling import correlation_matrix, describe_numeric, histogram
from rentalytics.operators.scoring import final_price


def test_quartiles_interpolate_between_order_statistics(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = describe_numeric(df, ["x"]).collect()[0]
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    assert r["count"] == 4 and r["min"] == 1.0 and r["max"] == 10.0


def test_correlation_pairs_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 1.0, 3.0), (2.0, 5.0, 3.0), (3.0, 4.0, 3.0), (9.0, None, 3.0),
                                (None, 7.0, 3.0)], "a double, b double, c double")
    corr = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(corr[("a", "b")] - 0.720577) < 1e-6 and corr[("a", "b")] == corr[("b", "a")]
    assert corr[("a", "a")] == 1.0 and corr[("c", "c")] is None and corr[("a", "c")] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (5.0,), (None,)], "x double")
    rows = histogram(df, F.col("x"), 4).collect()
    assert [r.n for r in rows] == [1, 0, 1, 1] and rows[-1].bin_high == 10.0
    const = histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), F.col("x"), 5).collect()
    assert len(const) == 1 and const[0].n == 2
    empty = histogram(spark.createDataFrame([(None,)], "x double"), F.col("x"), 5).collect()
    assert empty == []


def test_dummies_sorted_by_code_point_first_dropped(spark):
    df = spark.createDataFrame([("c",), ("a",), ("b",), (" a",)], "k string")
    layout = X.learn_layout(df, ["k"])
    assert layout.levels["k"] == (" a", "a", "b", "c")
    layout = X.FeatureLayout(numeric=(), flags=(), levels=layout.levels)
    assert layout.names == ["k_a", "k_b", "k_c"]
    rows = df.select("k", layout.vector().alias("f")).collect()
    assert {r.k: r.f for r in rows} == {"c": [0.0, 0.0, 1.0], "a": [1.0, 0.0, 0.0],
                                        "b": [0.0, 1.0, 0.0], " a": [0.0, 0.0, 0.0]}


def test_final_price_rounds_floors_and_keeps_null(spark):
    df = spark.createDataFrame([(-3.2,), (138.294,), (None,), (0.125,)], "p double")
    out = [r[0] for r in df.select(final_price(F.col("p"))).collect()]
    assert out[0] == 0.0 and out[1] == 138.29 and out[2] is None
    assert out[3] in (0.12, 0.13)


def test_column_of_many_levels_is_encoded_whole(spark):
    df = spark.range(2500).selectExpr("lpad(id % 1250, 4, '0') AS k")
    layout = X.FeatureLayout(numeric=(), flags=(), levels=X.learn_layout(df, ["k"]).levels)
    assert len(layout.names) == 1249
    odd = df.distinct().unionByName(spark.createDataFrame([(None,), ("unknown",)], "k string"))
    ones = F.filter(F.sequence(F.lit(1), F.size("f")), lambda i: F.element_at("f", i) == 1.0)
    rows = odd.select("k", layout.vector().alias("f")).select("k", F.size("f").alias("n"), ones.alias("at")).collect()
    assert len(rows) == 1252 and {r.n for r in rows} == {1249}
    assert all(r.at == ([int(r.k)] if r.k and r.k.isdigit() and int(r.k) else []) for r in rows)
