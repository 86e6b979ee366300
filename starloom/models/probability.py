"""Train, persist and apply binary logistic regression models."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.warehouse import Warehouse


def train_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on the boolean `label_col`.

    String features are treated as categorical, and null and unseen values are supported. One row
    with all-null features is added per class, so that too little data yields a conservative model
    instead of a failure.
    """
    labelled = train_df.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    prior = train_df.sparkSession.range(0, 2, numPartitions=1).toDF("label")
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols), outputCol="features", numFeatures=2**13
        ),
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        labelled.unionByName(prior, allowMissingColumns=True)
    )


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save the model as the next version of `name`, visible only once it is fully written."""
    model_dir = f"{warehouse.location}/models/{name}"
    staging_dir = f"{model_dir}/draft-{uuid4().hex}"
    model.save(staging_dir)
    warehouse.files.move(
        staging_dir, f"{model_dir}/{_get_latest_version(warehouse, model_dir) + 1}"
    )


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest saved version of a model."""
    model_dir = f"{warehouse.location}/models/{name}"
    return PipelineModel.load(
        f"{model_dir}/{_get_latest_version(warehouse, model_dir)}"
    )


def _get_latest_version(warehouse: Warehouse, model_dir: str) -> int:
    return max(
        (int(name) for name in warehouse.files.names(model_dir) if name.isdigit()),
        default=0,
    )
