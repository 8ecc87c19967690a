"""Schemas for the control and bronze tables, and pre-write schema validation."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaViolation(ValueError):
    """Raised when a DataFrame does not conform to the target table's schema."""


def required(name: str, data_type: DataType) -> StructField:
    """Create a non-nullable field.

    The catalog makes every column of a Parquet table nullable, so the NOT NULL constraint is
    also stored in the field metadata, which the catalog preserves.
    """
    return StructField(name, data_type, nullable=False, metadata={"required": True})


def is_required(field: StructField) -> bool:
    """Return whether the field has a NOT NULL constraint."""
    return field.metadata.get("required", not field.nullable)


STATUS_LOG = StructType(
    [
        required("table_name", StringType()),
        StructField("load_status", StringType()),
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
        StructField("error_message", StringType()),
        StructField("last_updated", TimestampType()),
    ]
)

DEPENDENCIES = StructType(
    [
        required("silver_table_name", StringType()),
        StructField("bronze_tables", StringType()),
        StructField("all_loaded", BooleanType()),
        StructField("last_checked", TimestampType()),
        StructField("load_date", DateType()),
        StructField("comment_text", StringType()),
    ]
)

CONFIG = StructType(
    [
        required("silver_table_name", StringType()),
        StructField("source_table_name", StringType()),
        required("transformation_logic_type", StringType()),
        required("transformation_logic", StringType()),
        StructField("refresh_frequency", StringType()),
        StructField("last_refreshed", TimestampType()),
        StructField("dependencies", StringType()),
        StructField("owner_team", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

STATUS_FEED = StructType(
    [
        required("message_id", LongType()),
        required("sent_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

BRONZE_READINGS = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("meter_id", LongType()),
        StructField("read_at", StringType()),
        StructField("kwh", StringType()),
        required("ingested_at", TimestampType()),
    ]
)

BRONZE_METERS = StructType(
    [
        required("change_id", LongType()),
        StructField("meter_id", LongType()),
        required("change_type", StringType()),
        StructField("site", StringType()),
        StructField("tariff", StringType()),
        StructField("changed_at", TimestampType()),
    ]
)

# CamelCase columns in existing control tables that need more than a snake_case conversion.
_COLUMN_RENAMES = {"Comments": "comment_text", "Owner": "owner_team"}


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename a control table's CamelCase columns, such as ``TableName``, to snake_case."""
    column_names = [
        _COLUMN_RENAMES.get(name) or re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()
        for name in df.columns
    ]
    return df if column_names == df.columns else df.toDF(*column_names)


def select_declared_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Normalize column names and drop any columns not declared in ``schema``."""
    normalized = normalize_column_names(df)
    column_names = [name for name in schema.names if name in normalized.columns]
    return (
        normalized
        if column_names == normalized.columns
        else normalized.select(*column_names)
    )


def check_columns(df: DataFrame, schema: StructType) -> None:
    """Raise :class:`SchemaViolation` if a column is undeclared or has the wrong data type."""
    expected_types = {field.name: field.dataType for field in schema}
    mismatches = [
        field.simpleString()
        for field in df.schema
        if expected_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SchemaViolation(
            f"{', '.join(mismatches)} not declared in {schema.simpleString()}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in ``schema`` order, filling missing columns with nulls."""
    check_columns(df, schema)
    input_columns = df.columns
    if input_columns == schema.names:
        return df
    return df.select(
        *(
            (
                f.name
                if f.name in input_columns
                else F.lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
        )
    )


def validate(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply :func:`conform_to_schema` and enforce NOT NULL constraints, which Parquet does not."""
    df = conform_to_schema(df, schema)
    required_columns = [field.name for field in schema if is_required(field)]
    has_null = reduce(or_, (F.isnull(name) for name in required_columns), F.lit(False))
    invalid_row = df.filter(has_null).select(*required_columns).first()
    if invalid_row is not None:
        null_columns = ", ".join(
            name for name in required_columns if invalid_row[name] is None
        )
        raise SchemaViolation(f"Null in required column: {null_columns}")
    return df
