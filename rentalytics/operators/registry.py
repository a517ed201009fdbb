"""The saved price-model registry: catalog views, package checks, the
production model and staging promotion.

A registry row describes a linear package completely: ordered feature names,
per-feature scaling ``(x - center) / scale``, intercept and coefficients.
Tree packages carry scaling and names but no coefficients; they are listed and
checked but cannot be evaluated from the registry row alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import METRICS_TYPE

METRIC_FIELDS = [f.name for f in METRICS_TYPE.fields]
TEST_METRICS = ("r2_test", "rmse_test", "mae_test", "mape_test")


def _metric(name: str) -> Column:
    return F.col("metrics").getField(name)


def consistent(n_features: Column | None = None) -> Column:
    """coefficients null or of n entries, and center and scale of n entries."""
    n = n_features if n_features is not None else F.size("feature_names")
    coefs_ok = F.col("coefficients").isNull() | (F.size("coefficients") == n)
    return F.coalesce(coefs_ok & (F.size("center") == n) & (F.size("scale") == n), F.lit(False))


def usable() -> Column:
    """A linear package that can price a vector: every array present and as
    long as the feature list."""
    n = F.size("feature_names")
    return F.coalesce(F.col("coefficients").isNotNull() & F.col("center").isNotNull()
                      & F.col("scale").isNotNull() & (F.size("coefficients") == n)
                      & (F.size("center") == n) & (F.size("scale") == n), F.lit(False))


def model_catalog(registry: DataFrame) -> DataFrame:
    return registry.select(
        "model_id", "model_name", "family", "stage", "target_name",
        F.size("feature_names").cast("int").alias("n_features"),
        F.col("coefficients").isNotNull().alias("has_coefficients"),
        consistent().alias("consistent"),
        *[_metric(m).alias(m) for m in TEST_METRICS], "created_at")


def model_feature_list(registry: DataFrame) -> DataFrame:
    return registry.select("model_id", F.posexplode("feature_names").alias("position", "feature_name")) \
                   .select("model_id", F.col("position").cast("int").alias("position"), "feature_name")


def overfit_check(registry: DataFrame, limit: float = 0.1) -> DataFrame:
    gap = _metric("r2_train") - _metric("r2_test")
    return registry.select("model_id", "model_name", gap.alias("r2_gap"),
                           (gap > F.lit(limit)).alias("overfit"))


def production_model(registry: DataFrame) -> DataFrame:
    """The 'production' row with the latest created_at (ties: larger model_id)."""
    return (registry.where(F.col("stage") == "production")
                    .orderBy(F.col("created_at").desc(), F.col("model_id").desc()).limit(1))


def load_model_package(registry: DataFrame, model_id: int | None = None) -> DataFrame:
    """Check one package: required parts present and consistent; a missing
    name becomes 'Unknown', missing metrics become null."""
    row = production_model(registry) if model_id is None else \
        registry.where(F.col("model_id") == F.lit(model_id))
    n = F.size("feature_names")
    loadable = F.coalesce(
        F.col("feature_names").isNotNull() & F.col("center").isNotNull() & F.col("scale").isNotNull()
        & (F.size("center") == n) & (F.size("scale") == n)
        & (F.col("coefficients").isNull() | (F.size("coefficients") == n)), F.lit(False))
    return row.select("model_id", F.coalesce("model_name", F.lit("Unknown")).alias("model_name"),
                      n.cast("int").alias("n_features"), loadable.alias("loadable"),
                      *[_metric(m).alias(m) for m in TEST_METRICS])


def promote_if_better(registry: DataFrame) -> DataFrame:
    """Per model name with a staging package: does its newest staging package
    beat the latest non-staging one on test R2 (strictly)? With no incumbent
    it is promoted; a missing candidate R2 never beats an incumbent."""
    order = F.struct("created_at", "model_id")
    staging = F.col("stage") == "staging"
    per_name = registry.groupBy("model_name").agg(
        F.max_by(F.when(staging, F.col("model_id")), F.when(staging, order)).alias("candidate_id"),
        F.max_by(F.when(staging, _metric("r2_test")), F.when(staging, order)).alias("candidate_r2"),
        F.max_by(F.when(~staging, F.col("model_id")), F.when(~staging, order)).alias("incumbent_id"),
        F.max_by(F.when(~staging, _metric("r2_test")), F.when(~staging, order)).alias("incumbent_r2"),
        F.count_if(staging).alias("_n_staging"))
    promote = F.col("incumbent_id").isNull() | F.coalesce(
        F.col("candidate_r2") > F.col("incumbent_r2"), F.lit(False))
    return (per_name.where(F.col("_n_staging") > 0)
                    .select("model_name", "candidate_id", "incumbent_id", "candidate_r2",
                            "incumbent_r2", promote.alias("promote")))


@dataclass(frozen=True)
class LinearPackage:
    """A usable linear package, fetched from its registry row."""
    model_id: int
    model_name: str | None
    feature_names: tuple[str, ...]
    center: tuple[float, ...]
    scale: tuple[float, ...]
    intercept: float | None
    coefficients: tuple[float, ...]

    @staticmethod
    def from_row(row) -> "LinearPackage":
        return LinearPackage(row["model_id"], row["model_name"], tuple(row["feature_names"]),
                             tuple(row["center"]), tuple(row["scale"]), row["intercept"],
                             tuple(row["coefficients"]))

    @property
    def width(self) -> int:
        return len(self.feature_names)

    def predict(self, values: list[Column] | Column) -> Column:
        """``intercept + sum_i coef_i * (x_i - center_i) / scale_i``, summed in
        feature order by one ``aggregate`` over literal parameter arrays (a
        shallow expression that stays inside code generation)."""
        return linear_prediction(values, self.intercept, self.coefficients, self.center, self.scale)


def linear_prediction(values: list[Column] | Column, intercept: float | None,
                      coefficients, center, scale) -> Column:
    """The feature array and the three literal parameter arrays are zipped
    (each evaluated once per row) and folded left to right."""
    x = F.array(*values) if isinstance(values, list) else values
    if len(coefficients) == 0:
        return F.lit(intercept).cast("double")
    zipped = F.arrays_zip(x.alias("x"), *[F.lit([float(v) for v in arr]).alias(name)
                                          for name, arr in (("c", coefficients), ("m", center),
                                                            ("s", scale))])
    total = F.aggregate(zipped, F.lit(0.0),
                        lambda acc, e: acc + e["c"] * (e["x"] - e["m"]) / e["s"])
    return F.lit(intercept).cast("double") + total


def fetch_packages(registry: DataFrame) -> list[LinearPackage]:
    """All usable packages, ordered by model_id: a few numbers per feature of each."""
    return [LinearPackage.from_row(r) for r in registry.where(usable()).orderBy("model_id").collect()]


def fetch_production(registry: DataFrame) -> tuple[object | None, LinearPackage | None]:
    """The production row (or None) and its package when usable (else None)."""
    rows = production_model(registry).select("*", usable().alias("_usable")).collect()
    if not rows:
        return None, None
    row = rows[0]
    return row, (LinearPackage.from_row(row) if row["_usable"] else None)


__all__ = ["model_catalog", "model_feature_list", "overfit_check", "production_model",
           "load_model_package", "promote_if_better", "LinearPackage", "fetch_packages",
           "fetch_production", "usable", "consistent"]
