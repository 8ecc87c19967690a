"""Loader that joins two bronze tables to compute daily consumption by site and tariff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import normalize_text
from sluice.functions.times import utc_day
from sluice.loading.metering import parse_latest_readings
from sluice.loading.transformations import LoadRequest
from sluice.operators.as_of import as_of_join
from sluice.operators.measures import running_max


def aggregate_daily_usage(readings_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Sum parsed readings by UTC date and the meter's site and tariff at the time of the reading.

    An as-of join selects the meter's latest change at or before each reading, so relocating a meter
    does not reassign its historical usage. Readings with no matching change get a null site.
    """
    meter_versions_df = (
        changes_df.filter(F.isnotnull("meter_id") & F.isnotnull("changed_at"))
        .groupBy("meter_id", F.col("changed_at").alias("read_at"))
        .agg(F.max(F.struct("change_id", "site", "tariff")).alias("meter"))
    )
    enriched_df = as_of_join(
        readings_df.drop("ingested_at"),
        meter_versions_df,
        ["meter_id"],
        "read_at",
        meter=running_max,
    )
    return enriched_df.groupBy(
        utc_day("read_at").alias("usage_day"),
        normalize_text("meter.site").alias("site"),
        normalize_text("meter.tariff").alias("tariff"),
    ).agg(F.count("*").alias("readings"), F.sum("kwh").alias("kwh"))


def load_site_usage(request: LoadRequest) -> None:
    """Rebuild the target from ``bronze_readings`` and the ``bronze_meters`` change log."""
    readings_df = parse_latest_readings(request.bronze("bronze_readings"))
    request.silver.replace(
        request.target,
        aggregate_daily_usage(readings_df, request.bronze("bronze_meters")),
    )
