"""Feature preparation for the daily-price models.

The encoded layout is: ``row_id``, ``mileage``, ``engine_power``, the seven
equipment flags as 0/1, then for ``brand``, ``fuel``, ``paint_color`` and
``car_type`` in turn one dummy per level except the first. Levels are the raw
values seen in the training frame (case and spaces count), sorted by code
point; dummies are named ``<column>_<level>``. An unseen level encodes as all
zeros.

The layout (levels) and the robust-scaling statistics are small model state:
they are computed by distributed aggregations and only their few values reach
the driver, where they become literals of the encoding and scaling expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import md5_below, md5_bucket
from .profiling import drop_incomplete
from .quantiles import exact_quantiles

NUMERIC_FEATURES = ("row_id", "mileage", "engine_power")
FLAG_FEATURES = ("private_parking_available", "has_gps", "has_air_conditioning",
                 "automatic_car", "has_connect", "has_speed_regulator", "winter_tires")
CATEGORICAL_FEATURES = ("brand", "fuel", "paint_color", "car_type")
LABEL = "rental_price_per_day"
# Test rows: md5('42:' || row_id) below this hex prefix, the lowest fifth of the hash range.
SPLIT_SALT = "42"
SPLIT_BOUND = "33333333"
# Cross-validation folds come from a second hash with its own salt.
FOLD_SALT = "cv-folds"


@dataclass(frozen=True)
class FeatureLayout:
    """Ordered encoded features of a listing."""
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    flags: tuple[str, ...] = FLAG_FEATURES
    levels: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def entries(self) -> list[tuple[str, str, str | None]]:
        """``(feature_name, source_column, level)`` in feature order."""
        out = [(c, c, None) for c in self.numeric] + [(c, c, None) for c in self.flags]
        for c, levels in self.levels.items():
            out += [(f"{c}_{lv}", c, lv) for lv in levels[1:]]
        return out

    @property
    def names(self) -> list[str]:
        return [name for name, _, _ in self.entries()]

    def vector(self) -> Column:
        """All features in order. A categorical column takes one expression,
        however many levels it has; null and unknown levels give zeros."""
        plain = F.array(*[F.col(c).cast("double") for c in (*self.numeric, *self.flags)])
        return F.concat(plain.cast("array<double>"),
                        *[dummies(F.col(c), levels) for c, levels in self.levels.items() if len(levels) > 1])

    def to_rows(self) -> list[tuple[int, str, str]]:
        return [(i, name, source) for i, (name, source, _) in enumerate(self.entries())]


def dummies(value: Column, levels: Sequence[str]) -> Column:
    """0/1 per level but the first: a 1 put into zeros at the level's place, then
    the first entry, where null and unknown levels go too, cut off."""
    place = F.greatest(F.array_position(F.array(*map(F.lit, levels)), value), F.lit(1)).cast("int")
    others = F.array_repeat(F.lit(0.0), len(levels) - 1)
    return F.slice(F.array_insert(others, place, F.lit(1.0)), 2, len(levels) - 1)


def training_frame(listings: DataFrame) -> DataFrame:
    """Listings with no missing value, repeated whole rows once.

    Rows equal in ``row_id`` are identical copies, so de-duplicating on the
    id is the same as comparing whole rows, with a single-column shuffle key.
    """
    return drop_incomplete(listings).dropDuplicates(["row_id"])


def learn_layout(frame: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> FeatureLayout:
    """Distinct levels of each categorical column, sorted by code point.

    A distributed ``distinct`` over (column, value) pairs. One value per level
    is fetched, as many as every encoded row has numbers. Repeated rows change
    nothing, so they need not be removed before.
    """
    pairs = frame.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in categorical])))
    levels: dict[str, list[str]] = {c: [] for c in categorical}
    for row in pairs.where(F.col("v").isNotNull()).distinct().collect():
        levels[row["c"]].append(row["v"])
    return FeatureLayout(levels={c: tuple(sorted(levels[c])) for c in categorical})


def encode(frame: DataFrame, layout: FeatureLayout, label: str = LABEL,
           keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """``(*keep, features array<double>, label double)``."""
    return frame.select(*keep, layout.vector().alias("features"),
                        F.col(label).cast("double").alias("label"))


def is_test_row(key: Column) -> Column:
    return md5_below(key, SPLIT_SALT, SPLIT_BOUND)


def split_column(key: str = "row_id") -> Column:
    return F.when(is_test_row(F.col(key)), F.lit("test")).otherwise(F.lit("train"))


def relisted_cars(frame: DataFrame) -> DataFrame:
    """Listings of a training frame that are equal in all but their ``row_id``, one row per car.

    ``leaks`` marks cars with train and test rows, whose test prices a model has seen.
    """
    test = F.count_if(is_test_row(F.col("row_id")))
    cars = frame.groupBy(*[c for c in frame.columns if c != "row_id"]).agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("listings"), test.alias("test_listings"))
    train = F.col("listings") - F.col("test_listings")
    return cars.where("listings > 1").select("first_row_id", "listings", train.alias("train_listings"), "test_listings",
                                             ((train > 0) & (F.col("test_listings") > 0)).alias("leaks"))


def fold_column(key: str = "row_id", folds: int = 5) -> Column:
    """Cross-validation fold in ``0..folds-1``, from a hash of the key only."""
    return md5_bucket(F.col(key), FOLD_SALT, folds)


def binary_quantile(n: int, ones: int, q: float) -> float | None:
    """Linearly interpolated quantile of n values that are 0 except ``ones`` of 1."""
    if n == 0:
        return None
    pos = (n - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)

    def value(index: int) -> float:
        return 1.0 if index >= n - ones else 0.0
    return value(lo) + (value(hi) - value(lo)) * (pos - lo)


def robust_scale_fit(train: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Per feature: median (``center``), q1, q3 and ``scale = q3 - q1`` (1 when 0),
    over the training rows, with linear interpolation between order statistics.

    Flags and dummies are 0/1, so their quartiles follow from counts; the
    unbounded numeric features (identifiers, odometer) use the distributed
    :func:`exact_quantiles`.
    """
    spark = train.sparkSession
    entries = layout.entries()
    numeric_idx = [i for i, (_, _, lv) in enumerate(entries) if lv is None and i < len(layout.numeric)]
    small_idx = [i for i in range(len(entries)) if i not in numeric_idx]
    feats = F.col("features")
    parts = []
    if small_idx:
        # Flags and dummies hold only 0 and 1: with n rows of which k are 1, the
        # sorted values are n - k zeros then k ones, so every interpolated
        # quantile follows from n and k. One aggregation row with a sum per
        # feature (bounded by the feature count) is all that is fetched.
        counts = train.agg(F.count(F.lit(1)).alias("_n"),
                           *[F.sum(feats[i]).alias(f"_k{i}") for i in small_idx]).collect()[0]
        n = int(counts["_n"])
        rows = []
        for i in small_idx:
            k = int(counts[f"_k{i}"] or 0)
            rows.append((i, binary_quantile(n, k, 0.25), binary_quantile(n, k, 0.5),
                         binary_quantile(n, k, 0.75)))
        parts.append(spark.createDataFrame(rows, "position int, q1 double, center double, q3 double"))
    if numeric_idx:
        long = train.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("position"), feats[i].alias("value")) for i in numeric_idx])))
        q = exact_quantiles(long, ["position"], "value", [0.25, 0.5, 0.75])
        parts.append(q.groupBy("position").agg(
            F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
            F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("center"),
            F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3")))
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    names = spark.createDataFrame([(i, n) for i, n in enumerate(layout.names)],
                                  "position int, feature_name string")
    scale = F.col("q3") - F.col("q1")
    return (names.join(F.broadcast(stats), "position", "left")
                 .select("position", "feature_name", "center", "q1", "q3",
                         F.when(scale == 0, F.lit(1.0)).otherwise(scale).alias("scale"))
                 .orderBy("position"))


@dataclass(frozen=True)
class ScalingStats:
    center: tuple[float, ...]
    scale: tuple[float, ...]

    @staticmethod
    def from_frame(stats: DataFrame) -> "ScalingStats":
        """Fetch the per-feature statistics: one row per feature."""
        rows = sorted(stats.select("position", "center", "scale").collect(), key=lambda r: r[0])
        return ScalingStats(tuple(float(r[1]) for r in rows), tuple(float(r[2]) for r in rows))

    def scaled(self, features: Column) -> Column:
        return F.array(*[(features[i] - F.lit(c)) / F.lit(s)
                         for i, (c, s) in enumerate(zip(self.center, self.scale))])


def scaled_moments(scaled_train: DataFrame, col: str = "scaled") -> DataFrame:
    """Cell count, mean and population std over every cell of the scaled matrix."""
    cells = scaled_train.select(F.explode(col).alias("_x"))
    return cells.agg(F.count(F.lit(1)).alias("n_cells"), F.avg("_x").alias("mean"),
                     F.stddev_pop("_x").alias("std"))
