"""Table profiling and cleaning: column profiles, missing values, numeric
summaries, correlations, histograms, IQR outliers and duplicate removal.

Every profile is one or two aggregations over the table; per-column results
come out as long tables ``(column_name, ...)`` so any schema works.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import histogram_bin
from .quantiles import exact_quantiles, quantile_columns

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def type_class(dtype: T.DataType) -> str:
    """'numeric' for integer and floating types, 'categorical' for strings,
    'boolean', else 'other'. Booleans are not numeric."""
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "categorical"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "other"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if type_class(f.dataType) == "numeric"]


def _long(df: DataFrame, rows: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*rows)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type name, type class and non-null count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_nn_{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.lit(type_class(f.dataType)).alias("type_class"),
                     F.col(f"_nn_{i}").alias("non_null"), F.col("_rows").alias("n_rows"))
            for i, f in enumerate(fields)]
    return _long(counts, rows)


def _is_missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value (null, or NaN for floating
    columns): count and percent of rows rounded to 2 decimals, largest first."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_is_missing(f)).alias(f"_m_{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m_{i}").alias("missing"),
                     F.col("_rows").alias("_rows"))
            for i, f in enumerate(fields)]
    return (_long(counts, rows)
            .where(F.col("missing") > 0)
            .select("column_name", "missing",
                    F.round(F.col("missing") * F.lit(100.0) / F.col("_rows"), 2).alias("missing_pct"))
            .orderBy(F.col("missing").desc(), "column_name"))


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of numeric columns.

    Moments come from one partial aggregation; quartiles from
    :func:`~rentalytics.operators.quantiles.exact_quantiles`, which stays
    distributed even for identifier columns with a distinct value per row.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = _long_values(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = quantile_columns(
        exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75]), ["column_name"],
        {0.25: "q25", 0.5: "q50", 0.75: "q75"})
    order = df.sparkSession.createDataFrame(list(enumerate(cols)), "_pos int, column_name string")
    # Both sides hold one row per listed column: the broadcast is bounded by len(cols).
    return (order.join(F.broadcast(moments), "column_name", "left")
                 .join(F.broadcast(quartiles), "column_name", "left")
                 .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                         "mean", "std", "min", "q25", "q50", "q75", "max", "_pos")
                 .orderBy("_pos").drop("_pos"))


def describe_approx(df: DataFrame, cols: Sequence[str] | None = None,
                    accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles
    (``percentile_approx``: bounded memory per column, rank error about n/accuracy)."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = _long_values(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    order = df.sparkSession.createDataFrame(list(enumerate(cols)), "_pos int, column_name string")
    return (order.join(F.broadcast(stats), "column_name", "left")
                 .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                         "mean", "min", "max",
                         F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                         F.col("_q")[2].alias("q75"), "_pos")
                 .orderBy("_pos").drop("_pos"))


def value_summary(df: DataFrame, col: str) -> DataFrame:
    """count, min, max, mean, median, sample std and quartiles of one column.

    Uses Spark's exact ``percentile`` (one counter per distinct value), meant
    for bounded domains such as prices."""
    x = F.col(col).cast("double")
    return df.agg(F.count(x).alias("count"), F.min(x).alias("min"), F.max(x).alias("max"),
                  F.avg(x).alias("mean"), F.median(x).alias("median"),
                  F.stddev_samp(x).alias("std"),
                  F.percentile(x, 0.25).alias("q25"), F.percentile(x, 0.75).alias("q75"))


# ---------------------------------------------------------------- correlations

def _pearson(a: str, b: str) -> Column:
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    if a == b:
        sxx = F.regr_sxx(x, x)
        return F.when(sxx > 0, F.lit(1.0))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # greatest/least skip nulls, so clamp only a defined coefficient.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns over rows
    where both are present; null with fewer than two such rows or a constant
    side. One aggregation computes every unordered pair."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    agg = df.agg(*[_pearson(cols[i], cols[j]).alias(f"_r_{i}_{j}") for i, j in pairs])
    rows = [F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                     F.col(f"_r_{min(i, j)}_{max(i, j)}").alias("corr"))
            for i in range(len(cols)) for j in range(len(cols))]
    return _long(agg, rows)


def target_correlations(df: DataFrame, target: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Signed correlation of every numeric column with ``target`` (itself included)."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    agg = df.agg(*[_pearson(c, target).alias(f"_r_{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_r_{i}").alias("corr"))
            for i, c in enumerate(cols)]
    return _long(agg, rows)


def top_correlated(df: DataFrame, target: str, k: int = 10,
                   cols: Sequence[str] | None = None) -> DataFrame:
    """The k columns most correlated with ``target`` in absolute value, target
    excluded, null correlations left out; ties go to the smaller name."""
    cols = [c for c in (cols if cols is not None else numeric_columns(df)) if c != target]
    corr = target_correlations(df, target, cols).where(F.col("corr").isNotNull())
    ranked = corr.withColumn("abs_corr", F.abs("corr")).orderBy(
        F.col("abs_corr").desc(), F.col("column_name").asc()).limit(k)
    # At most k rows remain: the rank window sees a bounded input.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("abs_corr").desc(), F.col("column_name").asc())
    return ranked.select("column_name", "corr", "abs_corr",
                         F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------- distributions

def histogram(values: DataFrame, x: Column, bins: int) -> DataFrame:
    """Equal-width histogram of ``x`` over ``[min, max]`` with ``bins`` bins,
    empty bins included. A constant column has the single bin 0; no values,
    no rows.

    The one-row bounds are broadcast to the binning pass; the bin grid is a
    ``range`` of ``bins`` rows.
    """
    spark = values.sparkSession
    vals = values.select(x.cast("double").alias("_x")).where(F.col("_x").isNotNull())
    bounds = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    counted = (vals.crossJoin(F.broadcast(bounds))
                   .select(histogram_bin(F.col("_x"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
                   .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
                 .crossJoin(F.broadcast(bounds))
                 .where(F.col("_lo").isNotNull() & ((F.col("_hi") != F.col("_lo")) | (F.col("bin") == 0))))
    width = F.col("_hi") - F.col("_lo")
    return (grid.join(counted, "bin", "left")
                .select("bin",
                        (F.col("_lo") + F.col("bin") * width / F.lit(bins)).alias("bin_low"),
                        (F.col("_lo") + (F.col("bin") + 1) * width / F.lit(bins)).alias("bin_high"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
                .orderBy("bin"))


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """One row: q1, median, q3, iqr and the fences ``q1 - k*iqr``, ``q3 + k*iqr``."""
    x = F.col(col).cast("double")
    q = df.agg(F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "median", "q3", iqr.alias("iqr"),
                    (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"))


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies strictly outside the fences, with ``side``.
    Reported, never removed. The fences are one broadcast row."""
    bounds = iqr_bounds(df, col, k).select("lower_fence", "upper_fence")
    x = F.col(col)
    return (df.crossJoin(F.broadcast(bounds))
              .where((x < F.col("lower_fence")) | (x > F.col("upper_fence")))
              .withColumn("side", F.when(x < F.col("lower_fence"), F.lit("low")).otherwise(F.lit("high")))
              .drop("lower_fence", "upper_fence"))


def box_summary(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers (furthest values inside the fences) and the
    outlier count."""
    bounds = iqr_bounds(df, col, k)
    x = F.col(col).cast("double")
    lo, hi = F.col("lower_fence"), F.col("upper_fence")
    stats = (df.select(x.alias("_x")).crossJoin(F.broadcast(bounds))
               .agg(F.min(F.when(F.col("_x") >= lo, F.col("_x"))).alias("lower_whisker"),
                    F.max(F.when(F.col("_x") <= hi, F.col("_x"))).alias("upper_whisker"),
                    F.count_if((F.col("_x") < lo) | (F.col("_x") > hi)).alias("n_outliers")))
    return bounds.crossJoin(stats).select(
        "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
        "lower_whisker", "upper_whisker", "n_outliers")


def outlier_summary(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Outlier count, percent of all rows (null values included in the
    denominator) and both fences."""
    bounds = iqr_bounds(df, col, k).select("lower_fence", "upper_fence")
    x = F.col(col).cast("double")
    lo, hi = F.col("lower_fence"), F.col("upper_fence")
    counts = (df.select(x.alias("_x")).crossJoin(F.broadcast(bounds))
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.count_if((F.col("_x") < lo) | (F.col("_x") > hi)).alias("n_outliers")))
    return counts.crossJoin(bounds).select(
        "n_outliers",
        F.coalesce(F.try_divide(F.col("n_outliers") * F.lit(100.0), F.col("_rows")), F.lit(0.0))
        .alias("outlier_pct"),
        "lower_fence", "upper_fence")


# ---------------------------------------------------------------- cleaning

def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no missing value in any column."""
    return df.na.drop(how="any")


def drop_duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group of equal rows (or rows equal on ``subset``)."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def cleaning_report(df: DataFrame) -> DataFrame:
    """rows_in, null cells, complete rows, surplus copies among complete rows
    (all columns compared) and the rows that remain."""
    cols = df.columns
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
    totals = df.agg(F.count(F.lit(1)).alias("rows_in"), null_cells.cast("long").alias("null_cells"))
    distinct = (drop_incomplete(df).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
                .agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_complete"),
                     F.count(F.lit(1)).alias("_distinct")))
    return totals.crossJoin(distinct).select(
        "rows_in", "null_cells", "rows_complete",
        (F.col("rows_complete") - F.col("_distinct")).alias("duplicate_rows"),
        F.col("_distinct").alias("rows_final"))


def find_target(columns: Sequence[str], target: str | None = None) -> str:
    """The label column: ``target`` if given, else ``rental_price_per_day`` when
    present, else the first name containing 'price' or 'rental' (any case)."""
    if target:
        return target
    if "rental_price_per_day" in columns:
        return "rental_price_per_day"
    for c in columns:
        if "price" in c.lower() or "rental" in c.lower():
            return c
    raise ValueError("no label column: none is named like a price or rental")


def distinct_values(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Distinct values of one column, with or without null."""
    out = df.select(col).distinct()
    return out.where(F.col(col).isNotNull()) if dropna else out


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-n, so ties are broken by
    every listed column; the limit is the point of a preview)."""
    return df.orderBy(*order_by).limit(n)
