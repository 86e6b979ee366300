"""Predict product categories from weight and dimensions, and forecast demand per category."""

from datetime import date

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.keys import number_rows
from starloom.operators.quantiles import impute_medians
from starloom.plans.shop import open_shop
from starloom.schemas import PRODUCT_MEASURES, PRODUCTS, SALE_DATE, UNKNOWN
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize

_SHARE_HALF_LIFE_DAYS = 90


def _shape_features() -> Column:
    """Build nearly independent log-scale features: size, weight-to-size and two aspect ratios."""
    weight, length, height, width = (
        F.coalesce(F.log(m), F.lit(0.0)) for m in PRODUCT_MEASURES
    )
    size = (length + height + width) / 3
    return array_to_vector(F.array(size, weight - size, length - width, height - size))


def _predict_categories(products: DataFrame, train_df: DataFrame) -> DataFrame:
    stages = [
        StringIndexer(inputCol="known_category", outputCol="label"),
        NaiveBayes(modelType="gaussian"),
    ]
    indexer, classifier = Pipeline(stages=stages).fit(train_df).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return label_decoder.transform(classifier.transform(products))


def missing_category_prediction(
    spark: SparkSession, folder: str, folds: int = 4
) -> DataFrame:
    """Return each product's recorded category and the one predicted from its weight and dimensions.

    Labelled products are stratified into `folds` folds and predicted out-of-fold, so a mismatch is
    real evidence of mislabelling. Unlabelled products use a model trained on all folds.
    """
    category = F.lower(F.trim("product_category_name"))
    cleaned = (
        open_shop(spark, folder)
        .latest(PRODUCTS)
        .select(
            "product_id",
            F.when(~category.isin("", UNKNOWN), category).alias("known_category"),
            *(
                F.when(F.col(name) > 0, F.col(name)).alias(name)
                for name in PRODUCT_MEASURES
            ),
        )
    )
    numbered = number_rows(
        cleaned, "turn", [F.asc_nulls_last("known_category"), "product_id"]
    )
    has_label = F.col("known_category").isNotNull()
    products = impute_medians(numbered, PRODUCT_MEASURES).withColumns(
        {
            "features": _shape_features(),
            "fold": F.when(has_label, F.col("turn") % folds).otherwise(folds),
        }
    )
    labelled = products.filter(has_label)
    nonempty_folds = {row.fold for row in labelled.select("fold").distinct().collect()}

    def predict_fold(fold: int) -> DataFrame:
        held_out = products.filter(F.col("fold") == fold)
        if nonempty_folds - {fold}:
            held_out = _predict_categories(
                held_out, labelled.filter(F.col("fold") != fold)
            )
        else:
            held_out = held_out.withColumn(
                "predicted_category", F.lit(None).cast("string")
            )
        return held_out.select("product_id", "known_category", "predicted_category")

    return union_all(run_concurrently(spark, predict_fold, range(folds + 1)))


def _forecast_total_units(
    units_by_day: dict[int, int],
    horizon_days: int,
    seasonality_weeks: int,
    level_weeks: int,
) -> list[float]:
    """Forecast total daily units from day 0, given history keyed by negative day offset.

    The level and weekly seasonality both use medians, so they are robust to a promotional week.
    """
    weeks = np.reshape(
        [units_by_day.get(day, 0) for day in range(-7 * seasonality_weeks, 0)], (-1, 7)
    )
    weeks = weeks[weeks.any(axis=1).argmax() :]
    seasonality = np.median(weeks, axis=0) + 1e-9
    week_forecast = (
        np.median(weeks[-level_weeks:].sum(axis=1)) * seasonality / seasonality.sum()
    )
    return np.resize(week_forecast, horizon_days).tolist()


def category_demand_forecast(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2023, 12, 4),
    horizon_days: int = 28,
    seasonality_weeks: int = 52,
    level_weeks: int = 8,
) -> DataFrame:
    """Return forecast and actual daily units per category from `start_date`, fitted on prior days.

    Daily sales per category are noisy, so the forecast is top-down: the shop total is forecast and
    then allocated by each category's recent share. The total's weekly seasonality is estimated from
    the last `seasonality_weeks` weeks and its level from the last `level_weeks` of those.
    """
    day, units = F.col("day"), F.col("units")
    daily = materialize(
        open_shop(spark, folder)
        .sales()
        .groupBy("category", F.datediff(SALE_DATE, F.lit(start_date)).alias("day"))
        .agg(F.count("*").alias("units"))
    )
    totals = (
        daily.filter(day.between(-7 * seasonality_weeks, -1))
        .groupBy(day)
        .agg(F.sum(units))
    )
    total_forecast = _forecast_total_units(
        dict(totals.collect()), horizon_days, seasonality_weeks, level_weeks
    )

    history = daily.filter(day < 0)
    weighted_units = F.sum(units * F.pow(2, day / _SHARE_HALF_LIFE_DAYS))
    share = weighted_units / (history.agg(weighted_units).first()[0] or 1)
    # The median minimises absolute error, and for counts it is about half a unit below the mean.
    forecast = F.greatest(F.col("share") * F.col("shop_units") - 0.5, F.lit(0.0))
    return (
        history.groupBy("category")
        .agg(share.alias("share"))
        .select("*", F.posexplode(F.lit(total_forecast)).alias("day", "shop_units"))
        .join(daily, ["category", "day"], "left")
        .select(
            "category",
            F.date_add(F.lit(start_date), day).alias("forecast_date"),
            F.coalesce(units, F.lit(0)).alias("actual_units"),
            forecast.alias("forecast_units"),
        )
    )
