"""Listed, suggested and agreed prices of cars: what the production model would ask,
how far customers' prices have moved from it, and a model that follows the season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from .evaluation import listing_prediction, number_columns, regression_metrics
from .features import CATEGORICAL_FEATURES, LABEL, FeatureLayout, is_test_row, learn_layout
from .models import cross_products, solve_least_squares
from .registry import LinearPackage
from .scoring import final_price

MONTHS = tuple(f"{m:02d}" for m in range(1, 13))


def price_of(listings: DataFrame, package: LinearPackage) -> Column:
    """A package's price for a listing. The row id counts as average, so equal cars cost the same."""
    return listing_prediction(package, listings.columns, number_columns(listings), at_center=("row_id",))


def described(listings: DataFrame) -> DataFrame:
    """Listings with nothing missing but perhaps the price, one row per ``row_id``."""
    return listings.dropna(subset=[c for c in listings.columns if c != LABEL]).dropDuplicates(["row_id"])


def listing_price_review(listings: DataFrame, package: LinearPackage | None) -> DataFrame:
    """A suggested price for every listing, and how far the listed one lies above it.

    ``problem`` says why there is none: ``model_unavailable`` or ``missing_value``.
    """
    available = package is not None and package.intercept is not None
    missing = F.array_contains(F.array(*[F.col(c).isNull() for c in listings.columns if c != LABEL]), True)
    problem = F.when(missing, F.lit("missing_value")) if available else F.lit("model_unavailable")
    price = final_price(price_of(listings, package)) if available else F.lit(None).cast("double")
    rows = listings.dropDuplicates(["row_id"]).select(
        "row_id", F.col(LABEL).alias("listed_price"), problem.alias("problem"), price.alias("price"))
    suggested = F.when(F.col("problem").isNull(), F.col("price"))
    return rows.select("row_id", "listed_price", suggested.alias("suggested_price"),
                       (F.col("listed_price") - suggested).alias("difference"), "problem")


def price_model_decay(bookings: DataFrame, listings: DataFrame, package: LinearPackage | None) -> DataFrame:
    """Per month of booking: agreed prices against those of the package. No rows without a usable package."""
    usable = package is not None and package.intercept is not None
    cars = described(listings)
    prices = cars.select(F.col("row_id").alias("listing_row_id"),
                         (price_of(cars, package) if usable else F.lit(None).cast("double")).alias("prediction"))
    rows = bookings.where(F.lit(usable)).select("listing_row_id", F.trunc(utc_date("booked_at"), "month").alias("month"),
                                                F.col("daily_price").cast("double").alias("label")).join(prices, "listing_row_id")
    means = rows.groupBy("month").agg(F.avg("label").alias("agreed_mean"), F.avg(F.col("label") - F.col("prediction")).alias("bias"))
    return regression_metrics(rows, ["month"]).join(means, "month").select(
        "month", F.col("n").alias("bookings"), "agreed_mean", "bias", "rmse", "mae", "mape")


def seasonal_prices(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """``(booking_id, actual, predicted)`` for the held-out fifth of the bookings.

    Least squares over the car's features and the month of booking, learnt from all other
    bookings of described cars. Without any of those there is nothing to predict from, and no rows.
    """
    cars = described(listings).drop(LABEL)
    levels = learn_layout(cars, CATEGORICAL_FEATURES).levels
    layout = FeatureLayout(numeric=("mileage", "engine_power"), levels={**levels, "month": MONTHS})
    rows = (bookings.select("booking_id", F.col("listing_row_id").alias("row_id"), F.col("daily_price").cast("double").alias("label"),
                            F.date_format(utc_date("booked_at"), "MM").alias("month")).join(cars, "row_id")
            .select("booking_id", "label", layout.vector().alias("features"), is_test_row(F.col("booking_id")).alias("test")))
    products = cross_products(rows.where("NOT test"), len(layout.names), "features")
    test = rows.where("test")
    if products[0, 0] == 0:
        return test.where("false").select("booking_id", F.col("label").alias("actual"), F.col("label").alias("predicted"))
    price = solve_least_squares(products).predict(F.col("features"))
    return test.select("booking_id", F.col("label").alias("actual"), F.greatest(price, F.lit(0.0)).alias("predicted"))
