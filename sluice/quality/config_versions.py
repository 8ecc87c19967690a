"""Build an SCD Type 2 history of transformations from the append-only config table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.config import TRANSFORMATION_COLUMNS
from sluice.functions.text import digest
from sluice.operators.aggregates import max_row_per_key
from sluice.operators.measures import lead, lag, row_number
from sluice.operators.ordered import Windows, apply_per_key


def transformation_versions(config: DataFrame) -> DataFrame:
    """Return one row per target and transformation version, with its validity period.

    An edit takes effect at ``updated_at``, falling back to ``created_at`` and then the epoch.
    Edits to non-transformation columns do not create a version. ``valid_to`` is null for the
    current version.
    """
    valid_from = F.coalesce("updated_at", "created_at", F.timestamp_seconds(F.lit(0)))
    versions = apply_per_key(
        config.withColumn("valid_from", valid_from),
        ["silver_table_name"],
        _build_versions,
    )
    return versions.select(
        "silver_table_name",
        F.col("version_no").cast("int"),
        *TRANSFORMATION_COLUMNS,
        "valid_from",
        "valid_to",
    )


def _build_versions(config: DataFrame, windows: Windows) -> DataFrame:
    edits = max_row_per_key(
        config, ["silver_table_name", "valid_from"], TRANSFORMATION_COLUMNS
    )
    transformation_hash = F.concat(*map(digest, TRANSFORMATION_COLUMNS))
    changes = (
        windows.scan(edits, ["valid_from"], before=lag(transformation_hash))
        .filter(~transformation_hash.eqNullSafe(F.col("before")))
        .drop("before")
    )
    return windows.scan(
        changes,
        ["valid_from"],
        version_no=row_number(),
        valid_to=lead(F.col("valid_from")),
    )
