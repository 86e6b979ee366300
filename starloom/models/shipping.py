"""Freight cost and late delivery risk models."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.probability import save_model, train_classifier, with_probability
from starloom.operators.skew import lookup
from starloom.plans.shop import open_shop
from starloom.schemas import ITEMS, PRODUCT_MEASURES, PRODUCTS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

LATE_DELIVERY_MODEL = "late_delivery"
_RISK_FEATURES = ("state", "weekday", "month", "log_promised_days", "log_items")

# Two predictors are treated as collinear when 1 - r^2 is at or below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def _with_risk_features(orders: DataFrame) -> DataFrame:
    """Add late delivery features, using only data available when the order is placed."""
    promised_days = F.greatest(F.datediff("estimated_date", "purchase_date"), F.lit(0))
    features = (
        F.upper("customer_state"),
        F.dayofweek("purchase_date").cast("string"),
        F.month("purchase_date").cast("string"),
        F.log1p(promised_days),
        F.log1p("item_count"),
    )
    return orders.withColumns(dict(zip(_RISK_FEATURES, features)))


def train_late_delivery(warehouse: Warehouse, delivered: DataFrame) -> PipelineModel:
    """Train the late delivery model on `fact_orders` rows labelled with `is_late`, and save it."""
    model = train_classifier(_with_risk_features(delivered), _RISK_FEATURES, "is_late")
    save_model(warehouse, LATE_DELIVERY_MODEL, model)
    return model


def score_late_delivery(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add `late_probability` to rows of `fact_orders`, delivered or not."""
    scored = with_probability(_with_risk_features(orders), model, "late_probability")
    return scored.drop(*_RISK_FEATURES)


def late_delivery_risk(
    spark: SparkSession,
    folder: str,
    cutoff_date: date = date(2023, 7, 1),
    target: str | None = None,
) -> DataFrame:
    """Train on delivered orders placed before `cutoff_date` and score the rest for late delivery."""
    orders = materialize(
        open_shop(spark, folder)
        .delivered_orders("purchase_date", "delivered_date", "estimated_date")
        .select(
            "order_id",
            "customer_state",
            "purchase_date",
            "estimated_date",
            "item_count",
            (F.col("delivered_date") > F.col("estimated_date")).alias("is_late"),
        )
    )
    is_train = F.col("purchase_date") < cutoff_date
    model = train_late_delivery(
        Warehouse.for_results(spark, target), orders.filter(is_train)
    )
    scored = score_late_delivery(model, orders.filter(~is_train))
    return scored.select("order_id", "is_late", "late_probability")


def freight_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of item freight on product weight (kg) and volume (litres).

    The covariances are computed in one pass and the coefficients solved in closed form. If weight
    and volume are collinear there is no unique solution, and all columns but `item_rows` are null.
    """
    shop = open_shop(spark, folder)
    grams, length, height, width = (
        F.col(name).cast("double") for name in PRODUCT_MEASURES
    )
    sizes = shop.latest(PRODUCTS).select(
        "product_id",
        (grams / 1_000).alias("kg"),
        (length * height * width / 1_000).alias("litres"),
    )
    train_df = lookup(shop.latest(ITEMS), sizes, "product_id", "inner").select(
        "kg", "litres", F.col("freight_value").cast("double").alias("freight")
    )

    var_kg = F.var_pop("kg")
    var_litres = F.var_pop("litres")
    cov_kg_litres = F.covar_pop("kg", "litres")
    cov_kg_freight = F.covar_pop("kg", "freight")
    cov_litres_freight = F.covar_pop("litres", "freight")
    determinant = var_kg * var_litres - cov_kg_litres * cov_kg_litres
    determinant = F.when(
        determinant > _COLLINEARITY_TOLERANCE * var_kg * var_litres, determinant
    )
    per_kg = (
        cov_kg_freight * var_litres - cov_litres_freight * cov_kg_litres
    ) / determinant
    per_litre = (
        cov_litres_freight * var_kg - cov_kg_freight * cov_kg_litres
    ) / determinant
    residual_var = (
        F.var_pop("freight") - per_kg * cov_kg_freight - per_litre * cov_litres_freight
    )
    return train_df.dropna().agg(
        F.count("*").alias("item_rows"),
        (F.avg("freight") - per_kg * F.avg("kg") - per_litre * F.avg("litres")).alias(
            "intercept"
        ),
        per_kg.alias("per_kg"),
        per_litre.alias("per_litre"),
        F.sqrt(F.abs(residual_var)).alias("rmse"),
    )
