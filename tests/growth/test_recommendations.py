"""Tests that array-based and row-level ranking of a customer's candidates give the same results."""

from starloom.models import recommendations
from starloom.schemas import PERSON
from tests.growth.watching import capture_dataframes
from tests.support import assert_same_rows, collect_rows


def test_row_level_ranking_is_used_only_for_customers_with_many_products(
    spark, monkeypatch
):
    sales = spark.range(300).selectExpr(
        f"string(floor(sqrt(id div 3))) AS {PERSON}",
        "string(id div 3) AS order_id",
        "string(pmod(hash(id), 25)) AS product_id",
    )
    row_ranking_inputs = capture_dataframes(
        monkeypatch, recommendations, "_places_to_consider"
    )
    expected = collect_rows(recommendations.recommend(sales, 12))
    assert row_ranking_inputs[0].isEmpty()
    for threshold in (0, 15):
        monkeypatch.setattr(recommendations, "_FEW_PRODUCTS", threshold)
        assert_same_rows(collect_rows(recommendations.recommend(sales, 12)), expected)
