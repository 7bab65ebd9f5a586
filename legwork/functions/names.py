"""Normalization of personal names for matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim leading and trailing spaces."""
    return F.lower(F.trim(name))


def name_key(name: Column | str) -> Column:
    """Build a match key: apply Unicode NFC, lowercase, and collapse and trim whitespace. Accents are preserved."""

    # Spark has no Unicode normalization function. Nesting the UDF makes it serialize by value, so
    # executors don't need the package installed.
    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(F.regexp_replace(F.lower(normalize_nfc(name)), r"[ \t\r\n]+", " "))
