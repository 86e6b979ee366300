"""Standardize and impute customer city names using lookups derived from the customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import spelling_key
from starloom.operators.dedupe import mode_per_key
from starloom.operators.skew import lookup
from starloom.schemas import CITY, STATE, ZIP
from starloom.sources.scratch import materialize


def build_city_spelling_lookup(customers: DataFrame) -> DataFrame:
    """Map each city spelling in a state to its `match_key`, `standard_city` and `record_count`.

    Spellings that differ only in case, accents, Unicode form or whitespace map to the most frequent
    variant. Typos and cities with the same name in other states are not merged.
    """
    spellings = materialize(
        customers.groupBy(STATE, CITY)
        .agg(F.count("*").alias("record_count"))
        .dropna()
        .withColumns({"match_key": spelling_key(F.col(CITY)), "state": F.upper(STATE)})
    )
    group_keys = ["match_key", "state"]
    spelling_counts = spellings.groupBy(
        *group_keys, F.col(CITY).alias("standard_city")
    ).agg(F.sum("record_count").alias("uses"))
    standard_spellings = mode_per_key(
        spelling_counts, group_keys, "standard_city", "uses"
    )
    return lookup(spellings, standard_spellings, group_keys).select(
        STATE, CITY, "match_key", "standard_city", "record_count"
    )


def get_most_frequent_city_by_zip(customers: DataFrame) -> DataFrame:
    """Return each zip prefix's most frequent `imputed_city`, with `supporting_rows` and `confidence`."""
    city_counts = customers.groupBy(ZIP, F.col(CITY).alias("imputed_city")).agg(
        F.count("*").alias("supporting_rows")
    )
    return (
        mode_per_key(city_counts.dropna(), [ZIP], "imputed_city", "supporting_rows")
        .withColumn("confidence", F.col("supporting_rows") / F.col("total"))
        .drop("total")
    )


def standardize_addresses(customers: DataFrame) -> DataFrame:
    """Uppercase states, standardize city spellings and impute null cities from the zip prefix."""
    standardized_df = materialize(
        lookup(customers, build_city_spelling_lookup(customers), [STATE, CITY])
        .withColumns({CITY: F.coalesce("standard_city", CITY), STATE: F.upper(STATE)})
        .select(*customers.columns)
    )
    imputed_df = (
        lookup(
            standardized_df.filter(F.col(CITY).isNull()),
            get_most_frequent_city_by_zip(standardized_df),
            ZIP,
        )
        .withColumn(CITY, F.col("imputed_city"))
        .select(*customers.columns)
    )
    return standardized_df.filter(F.col(CITY).isNotNull()).unionByName(imputed_df)
