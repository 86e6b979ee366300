"""Tests for model persistence, degenerate training data and label leakage."""

from datetime import datetime

from starloom.models.categories import missing_category_prediction
from starloom.models.probability import (
    load_model,
    save_model,
    train_classifier,
    with_probability,
)
from starloom.models.shipping import freight_cost_model
from tests.support import create_df, collect_rows, write_exports

LINEAGE = datetime(2024, 1, 1), "load.csv"


def test_reloaded_model_scores_null_and_unseen_features(spark, warehouse):
    train_rows = [("far", 1.0, True), ("near", 1.0, False)] * 20
    train_df = create_df(spark, train_rows, "place string, size double, late boolean")
    save_model(warehouse, "risk", train_classifier(train_df, ["place", "size"], "late"))
    test_rows = [("far", 1.0), ("near", None), ("elsewhere", 1.0), (None, None)]
    test_df = create_df(spark, test_rows, "place string, size double")
    scored_df = with_probability(test_df, load_model(warehouse, "risk"), "chance")
    probabilities = dict(collect_rows(scored_df, "place", "chance"))
    assert (
        0
        < probabilities["near"]
        < probabilities["elsewhere"]
        < probabilities["far"]
        < 1
    )
    assert probabilities["near"] < probabilities[None] < probabilities["far"]


def test_freight_fit_is_null_when_weight_and_volume_are_collinear(spark, tmp_path):
    sizes = [str(n) for n in range(1, 6)]
    tables = {
        "raw_products": [(n, "toys", f"{n}00", n, "3", "7", *LINEAGE) for n in sizes],
        "raw_order_items": [("o1", n, n, None, "1", n, *LINEAGE) for n in sizes],
    }
    fit_df = freight_cost_model(spark, write_exports(tmp_path, tables))
    assert collect_rows(fit_df) == [(5, None, None, None, None)]


def test_category_prediction_has_no_label_leakage(spark, tmp_path):
    products = [("p1", "toys", *"1111", *LINEAGE), ("p2", "books", *"9999", *LINEAGE)]
    folder = write_exports(tmp_path, {"raw_products": products})
    predictions = collect_rows(missing_category_prediction(spark, folder))
    assert predictions == [("p1", "toys", "books"), ("p2", "books", "toys")]
