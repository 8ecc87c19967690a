"""Helpers for preserving input columns through joins without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_columns(rows: DataFrame, **keys: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``keys``."""
    return rows.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def unnest_columns(nested_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in nested_df.schema["row"].dataType.names
    }
    columns.update(
        {name.lower(): result.alias(name) for name, result in results.items()}
    )
    return nested_df.select(*columns.values())


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))
