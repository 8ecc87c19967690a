"""Named loaders for meter data: a full refresh and an incremental upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.times import parse_utc, utc_day
from sluice.loading.transformations import LoadRequest
from sluice.operators.aggregates import max_row_per_key
from sluice.operators.joins import lookup_join

# Deduplication keeps the delivery of each reading that ranks highest by these columns.
DELIVERY_ORDER = ["ingested_at", "kwh", "read_at", "meter_id"]

READING_CHECKS = ("no_key", "unknown_meter", "bad_time", "bad_value")

_KWH_PATTERN = r"\A-?[0-9]{1,9}(\.[0-9]{1,3})?\z"
_METER_STATE_COLUMNS = ["change_id", "site", "tariff", "changed_at", "is_deleted"]


def parse_latest_readings(deliveries_df: DataFrame) -> DataFrame:
    """Keep the latest delivery for each non-null ``reading_id`` and parse its values."""
    keyed_df = deliveries_df.filter(F.isnotnull("reading_id"))
    return parse_deliveries(max_row_per_key(keyed_df, ["reading_id"], DELIVERY_ORDER))


def parse_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Parse ``read_at`` as a timestamp and ``kwh`` as a decimal. Invalid values become null."""
    return deliveries_df.select(
        "reading_id",
        "meter_id",
        parse_utc(F.col("read_at")).alias("read_at"),
        _parse_kwh().alias("kwh"),
        "ingested_at",
    )


def _parse_kwh() -> Column:
    kwh = F.trim("kwh")
    return F.when(kwh.rlike(_KWH_PATTERN), kwh.try_cast("decimal(12,3)"))


def validate_deliveries(deliveries_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return distinct deliveries with their ``load_day`` and first ``failed_check``, if any."""
    known_meters_df = changes_df.select(
        "meter_id", F.lit(True).alias("is_known")
    ).distinct()
    failure_conditions = [
        F.isnull("reading_id") | F.isnull("meter_id"),
        F.isnull("is_known"),
        parse_utc(F.col("read_at")).isNull(),
        _parse_kwh().isNull(),
    ]
    return lookup_join(
        deliveries_df.distinct(), known_meters_df, "meter_id", "left"
    ).select(
        *deliveries_df.columns,
        F.coalesce(*map(F.when, failure_conditions, READING_CHECKS)).alias(
            "failed_check"
        ),
        utc_day("ingested_at").alias("load_day"),
    )


def apply_meter_changes(
    changes_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Apply ``changes_df`` and return the state with the highest ``change_id`` for each meter.

    Deleted meters are kept as tombstones so that an older, late-arriving change cannot
    reinsert them.
    """
    states_df = (
        changes_df.filter(F.isnotnull("meter_id"))
        .withColumn("is_deleted", F.col("change_type") == "delete")
        .select("meter_id", *_METER_STATE_COLUMNS)
    )
    if existing_df is not None:
        states_df = states_df.unionByName(existing_df)
    return max_row_per_key(states_df, ["meter_id"], _METER_STATE_COLUMNS)


def load_readings(request: LoadRequest) -> None:
    """Rebuild the target from ``bronze_readings``."""
    request.silver.replace(
        request.target, parse_latest_readings(request.bronze("bronze_readings"))
    )


def load_meters(request: LoadRequest) -> None:
    """Idempotently upsert the ``bronze_meters`` change log into the target."""
    silver, target = request.silver, request.target
    existing_df = silver.read(target) if silver.exists(target) else None
    silver.replace(
        target, apply_meter_changes(request.bronze("bronze_meters"), existing_df)
    )
