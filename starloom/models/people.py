"""Customer segmentation and repeat purchase propensity models."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.probability import save_model, train_classifier, with_probability
from starloom.plans.shop import open_shop
from starloom.reports.customers import compute_rfm_metrics
from starloom.schemas import PERSON
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

REPEAT_PURCHASE_MODEL = "repeat_purchase"
QUARTER = timedelta(days=92)
_LOYALTY_FEATURES = (
    "log_orders",
    "log_recent_orders",
    "years_since_last",
    "years_since_first",
)


def customer_segments(
    spark: SparkSession, folder: str, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on standardised recency, log order count and log spend."""
    rfm = compute_rfm_metrics(open_shop(spark, folder))
    if rfm.isEmpty():
        return rfm.withColumn("segment", F.lit(0))
    metrics = (
        F.col("recency_days"),
        F.log1p("order_count"),
        F.log1p(F.greatest("spend", F.lit(0))),
    )
    moments = rfm.agg(
        *(F.struct(F.avg(metric), F.stddev_pop(metric)) for metric in metrics)
    ).first()
    scaled = (
        (metric - mean) / (stddev or 1)
        for metric, (mean, stddev) in zip(metrics, moments)
    )
    features_df = rfm.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments, predictionCol="segment", seed=0, maxIter=40, tol=0.01
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def build_loyalty_features(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Build features and a label for each customer with orders before `cutoff_date`.

    The label, `bought_again`, is true if they ordered in the quarter starting on that date.
    """
    days_ago = F.datediff(F.lit(cutoff_date), "purchase_date")
    years_ago = F.when(days_ago > 0, days_ago / 365)
    features = (
        F.log1p(F.count(years_ago)),
        F.log1p(F.sum(F.exp(-4 * years_ago))),
        F.min(years_ago),
        F.max(years_ago),
    )
    return (
        orders.groupBy(PERSON)
        .agg(
            F.count(years_ago).alias("prior_orders"),
            F.bool_or((days_ago <= 0) & (days_ago > -QUARTER.days)).alias(
                "bought_again"
            ),
            *(
                feature.alias(name)
                for name, feature in zip(_LOYALTY_FEATURES, features)
            ),
        )
        .filter(F.col("prior_orders") > 0)
    )


def train_repeat_purchase(
    warehouse: Warehouse, orders: DataFrame, cutoff_date: date
) -> PipelineModel:
    """Train and save the model, using the quarter before `cutoff_date` as the label window."""
    model = train_classifier(
        materialize(build_loyalty_features(orders, cutoff_date - QUARTER)),
        _LOYALTY_FEATURES,
        "bought_again",
    )
    save_model(warehouse, REPEAT_PURCHASE_MODEL, model)
    return model


def repeat_purchase_propensity(
    spark: SparkSession,
    folder: str,
    cutoff_date: date = date(2023, 10, 1),
    target: str | None = None,
) -> DataFrame:
    """Return each existing customer's repeat purchase probability and actual outcome.

    Both cover the quarter starting on `cutoff_date`.
    """
    delivered = open_shop(spark, folder).delivered_orders(PERSON, "purchase_date")
    orders = materialize(delivered.select(PERSON, "purchase_date"))
    model = train_repeat_purchase(
        Warehouse.for_results(spark, target), orders, cutoff_date
    )
    scored = with_probability(
        build_loyalty_features(orders, cutoff_date), model, "repeat_probability"
    )
    return scored.drop(*_LOYALTY_FEATURES)
