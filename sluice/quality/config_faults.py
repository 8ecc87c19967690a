"""Detect config errors that would otherwise surface only as failed or missed loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.control.config import NOTEBOOK, REFRESH_HOURS, SQL, TRANSFORMATION_COLUMNS
from sluice.functions.text import normalize_text, is_blank


def _last_edit(*columns: Column | str) -> Column:
    return F.max(F.struct("updated_at", *columns))


def find_config_faults(config: DataFrame) -> DataFrame:
    """Return (silver_table_name, issue, found) for each issue in a target's latest config.

    ``found`` is the invalid value. It is null for 'tied_edits', where different transformations
    share the latest ``updated_at`` and only lexicographic order determines which one runs.
    """
    variant_hash = F.xxhash64(*TRANSFORMATION_COLUMNS)
    max_hash, max_inverted_hash = (
        _last_edit(h.alias("v"))["v"]
        for h in (variant_hash, F.bitwise_not(variant_hash))
    )
    latest_config = config.groupBy("silver_table_name").agg(
        *(
            _last_edit(*TRANSFORMATION_COLUMNS)[name].alias(name)
            for name in TRANSFORMATION_COLUMNS
        ),
        *(
            _last_edit(name)[name].alias(name)
            for name in ("refresh_frequency", "owner_team")
        ),
        (max_hash != F.bitwise_not(max_inverted_hash)).alias("is_tied"),
    )

    logic_type, logic = map(F.col, TRANSFORMATION_COLUMNS)
    frequency = F.col("refresh_frequency")
    owner = F.col("owner_team")
    is_known_type = normalize_text(logic_type).isin(SQL.lower(), NOTEBOOK.lower())
    checks = {
        "misspelt_type": (is_known_type & ~logic_type.isin(SQL, NOTEBOOK), logic_type),
        "unsupported_type": (~is_known_type, logic_type),
        "blank_logic": (is_blank(logic), logic),
        "tied_edits": (F.col("is_tied"), F.lit(None).cast("string")),
        "unknown_frequency": (
            ~normalize_text(frequency).isin(*REFRESH_HOURS).eqNullSafe(True),
            frequency,
        ),
        "no_owner": (is_blank(owner), owner),
    }
    issues = (
        F.when(condition, F.struct(F.lit(issue).alias("issue"), value.alias("found")))
        for issue, (condition, value) in checks.items()
    )
    return latest_config.select(
        "silver_table_name", F.inline(F.array_compact(F.array(*issues)))
    )
