"""Feature jobs over the car listings: training frame, encoding, layout,
split, cross-validation folds and robust scaling.

Each job takes ``(spark, tables_dir)``. Reference SQL (DuckDB dialect over a
view named ``car_listings``) sits beside the jobs it describes; it derives the
dummy levels and the scaling statistics from the data exactly as the jobs do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..operators import features as X
from ..operators.profiling import drop_incomplete, find_target
from ..sources.tables import CAR_LISTINGS_SCHEMA, read_car_listings, table_path


@dataclass
class Prepared:
    """Everything the price models train on, built once per job."""
    frame: DataFrame          # cleaned listings, one row per row_id
    layout: X.FeatureLayout
    encoded: DataFrame        # row_id, split, features, label
    stats: DataFrame          # per-feature center, q1, q3, scale (train rows)
    scaling: X.ScalingStats

    def scaled(self) -> DataFrame:
        """row_id, split, scaled, label for train and test rows."""
        return self.encoded.select("row_id", "split", self.scaling.scaled(F.col("features")).alias("scaled"),
                                   "label")


def labelled_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings with their label column, whatever the file calls it, under its usual name."""
    path = table_path(tables_dir, "car_listings")
    target = find_target(spark.read.parquet(path).columns)
    if target == X.LABEL:
        return read_car_listings(spark, tables_dir)
    schema = ", ".join(f"`{target if f.name == X.LABEL else f.name}` {f.dataType.simpleString()}"
                       for f in CAR_LISTINGS_SCHEMA)
    return spark.read.schema(schema).parquet(path).withColumnRenamed(target, X.LABEL)


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = X.training_frame(labelled_listings(spark, tables_dir))
    others = [c for c in frame.columns if c != X.LABEL]
    return frame.select(*others, F.col(X.LABEL).cast("double").alias("label"))


def encoded_listings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, X.FeatureLayout]:
    listings = labelled_listings(spark, tables_dir)
    frame, layout = X.training_frame(listings), X.learn_layout(drop_incomplete(listings))
    encoded = X.encode(frame, layout).withColumn("split", X.split_column())
    return encoded, layout


def prepare(spark: SparkSession, tables_dir: str) -> Prepared:
    """Clean, encode, split and fit the scaling statistics on the train rows.

    The encoded frame feeds the level scan, every scaling statistic and the
    models, so it is persisted once (memory, spilling to disk)."""
    listings = labelled_listings(spark, tables_dir)
    frame, layout = X.training_frame(listings), X.learn_layout(drop_incomplete(listings))
    encoded = X.encode(frame, layout).withColumn("split", X.split_column()) \
               .persist(StorageLevel.MEMORY_AND_DISK)
    stats = X.robust_scale_fit(encoded.where(F.col("split") == "train"), layout)
    return Prepared(frame, layout, encoded, stats, X.ScalingStats.from_frame(stats))


def _fetched(stats: DataFrame) -> DataFrame:
    """A result of one row per feature at most, computed now, so that cached rows can go."""
    return stats.sparkSession.createDataFrame(stats.collect(), stats.schema)


def one_hot_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded, _ = encoded_listings(spark, tables_dir)
    return encoded.select("row_id", "features", "label")


def feature_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = X.learn_layout(drop_incomplete(labelled_listings(spark, tables_dir)))
    return spark.createDataFrame(layout.to_rows(),
                                 "position int, feature_name string, source_column string")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = X.training_frame(labelled_listings(spark, tables_dir))
    return frame.select("row_id", X.split_column().alias("split"))


def cv_fold_assignment(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    frame = X.training_frame(labelled_listings(spark, tables_dir))
    return (frame.where(~X.is_test_row(F.col("row_id")))
                 .select("row_id", X.fold_column("row_id", folds).alias("fold")))


def robust_scale_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded, layout = encoded_listings(spark, tables_dir)
    encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    stats = _fetched(X.robust_scale_fit(encoded.where(F.col("split") == "train"), layout))
    encoded.unpersist()
    return stats


def robust_scale_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepare(spark, tables_dir)
    prepared.encoded.unpersist()
    return prepared.scaled()


def scaled_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepare(spark, tables_dir)
    moments = _fetched(X.scaled_moments(prepared.scaled().where(F.col("split") == "train")))
    prepared.encoded.unpersist()
    return moments


# ---------------------------------------------------------------- reference SQL

_LISTING_COLUMNS = ["row_id", "brand", "mileage", "engine_power", "fuel", "paint_color", "car_type",
                    *X.FLAG_FEATURES, "rental_price_per_day"]

# Cleaned listings, the dummy levels, the feature layout and one row per
# (listing, feature) cell with its encoded value.
ENCODED_CELLS_SQL = """
WITH tf AS (
  SELECT DISTINCT * FROM car_listings WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _LISTING_COLUMNS) + """
), lv AS (
  SELECT 0 AS ci, 'brand' AS c, brand AS v FROM tf UNION
  SELECT 1, 'fuel', fuel FROM tf UNION
  SELECT 2, 'paint_color', paint_color FROM tf UNION
  SELECT 3, 'car_type', car_type FROM tf
), rk AS (
  SELECT ci, c, v, row_number() OVER (PARTITION BY ci ORDER BY v) AS k FROM lv
), base(position, feature_name, source_column) AS (
  VALUES """ + ", ".join(f"({i}, '{c}', '{c}')" for i, c in enumerate(list(X.NUMERIC_FEATURES) + list(X.FLAG_FEATURES))) + """
), layout AS (
  SELECT position, feature_name, source_column, NULL::VARCHAR AS level FROM base
  UNION ALL
  SELECT 9 + row_number() OVER (ORDER BY ci, v), c || '_' || v, c, v FROM rk WHERE k > 1
), cells AS (
  SELECT tf.row_id, l.position, l.feature_name,
         CASE WHEN l.level IS NOT NULL THEN
                (CASE l.source_column WHEN 'brand' THEN tf.brand WHEN 'fuel' THEN tf.fuel
                      WHEN 'paint_color' THEN tf.paint_color ELSE tf.car_type END = l.level)::DOUBLE
              ELSE CASE l.source_column """ + " ".join(
    f"WHEN '{c}' THEN tf.{c}::DOUBLE" for c in list(X.NUMERIC_FEATURES) + list(X.FLAG_FEATURES)) + """ END
         END AS x,
         md5('42:' || CAST(tf.row_id AS VARCHAR)) < '33333333' AS is_test
  FROM tf CROSS JOIN layout l
), st AS (
  SELECT position, quantile_cont(x, 0.5) AS center, quantile_cont(x, 0.25) AS q1,
         quantile_cont(x, 0.75) AS q3
  FROM cells WHERE NOT is_test GROUP BY position
), sc AS (
  SELECT position, center, q1, q3, CASE WHEN q3 - q1 = 0 THEN 1.0 ELSE q3 - q1 END AS scale FROM st
)
"""

TRAINING_FRAME_SQL = ("SELECT " + ", ".join(c for c in _LISTING_COLUMNS if c != "rental_price_per_day")
                      + ", rental_price_per_day::DOUBLE AS label FROM (SELECT DISTINCT * FROM car_listings WHERE "
                      + " AND ".join(f"{c} IS NOT NULL" for c in _LISTING_COLUMNS) + ")")

FEATURE_LAYOUT_SQL = ENCODED_CELLS_SQL + """
SELECT CAST(position AS INTEGER) AS position, feature_name, source_column FROM layout ORDER BY position
"""

ONE_HOT_LISTINGS_SQL = ENCODED_CELLS_SQL + """
SELECT c.row_id, list(c.x ORDER BY c.position) AS features, any_value(tf.rental_price_per_day)::DOUBLE AS label
FROM cells c JOIN tf USING (row_id) GROUP BY c.row_id
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT row_id, CASE WHEN md5('42:' || CAST(row_id AS VARCHAR)) < '33333333' THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT * FROM car_listings WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _LISTING_COLUMNS) + ")"

ROBUST_SCALE_FIT_SQL = ENCODED_CELLS_SQL + """
SELECT CAST(l.position AS INTEGER) AS position, l.feature_name, sc.center, sc.q1, sc.q3, sc.scale
FROM layout l LEFT JOIN sc USING (position) ORDER BY position
"""

ROBUST_SCALE_APPLY_SQL = ENCODED_CELLS_SQL + """
SELECT c.row_id, CASE WHEN any_value(c.is_test) THEN 'test' ELSE 'train' END AS split,
       list((c.x - sc.center) / sc.scale ORDER BY c.position) AS scaled,
       any_value(tf.rental_price_per_day)::DOUBLE AS label
FROM cells c JOIN sc USING (position) JOIN tf USING (row_id) GROUP BY c.row_id
"""

SCALED_MOMENTS_SQL = ENCODED_CELLS_SQL + """
SELECT count(*) AS n_cells, avg((x - center) / scale) AS mean, stddev_pop((x - center) / scale) AS std
FROM cells JOIN sc USING (position) WHERE NOT is_test
"""


def relisted_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars listed under several row ids, and those on both sides of the train/test split."""
    return X.relisted_cars(X.training_frame(read_car_listings(spark, tables_dir)))


_CAR_COLUMNS = ", ".join(c for c in _LISTING_COLUMNS if c != "row_id")
RELISTED_CARS_SQL = f"""
WITH tf AS (
  SELECT DISTINCT * FROM car_listings WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _LISTING_COLUMNS)}
), s AS (SELECT *, md5('42:' || CAST(row_id AS VARCHAR)) < '33333333' AS test FROM tf)
SELECT min(row_id) AS first_row_id, count(*) AS listings, count(*) FILTER (WHERE NOT test) AS train_listings,
       count(*) FILTER (WHERE test) AS test_listings, bool_or(test) AND NOT bool_and(test) AS leaks
FROM s GROUP BY {_CAR_COLUMNS} HAVING count(*) > 1
"""
