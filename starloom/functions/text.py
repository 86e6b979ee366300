"""Normalized keys for matching spelling variants of place names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def spelling_key(text: Column) -> Column:
    """Strip accents, lowercase and normalize whitespace, regardless of the input's Unicode form.

    Spark has no built-in Unicode decomposition, so that step runs in a pandas UDF. Apply this to
    distinct values rather than to every row.
    """

    @F.pandas_udf("string")
    def normalize_nfd(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFD", value), na_action="ignore"
        )

    unaccented = F.regexp_replace(normalize_nfd(text), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), r"[ \t\r\n]+", " "))
