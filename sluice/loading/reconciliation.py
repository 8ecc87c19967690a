"""Reconcile row counts to detect data loss; the audit only shows that a load raised no error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.times import utc_day
from sluice.operators.joins import union_all


def _count_by_day(df: DataFrame, **count_exprs: Column) -> DataFrame:
    grouped = df.groupBy(utc_day("ingested_at").alias("ingest_day"))
    return grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))


def reconcile_readings(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Reconcile bronze deliveries with silver readings by UTC ingestion date.

    Each delivery is ``without_id``, ``superseded`` by another delivery of the same reading, or
    expected in silver; ``missing`` is the expected count minus the ``stored`` count. The last two
    columns count stored readings whose timestamp or kWh value could not be parsed.
    """
    latest_deliveries_df = (
        bronze_df.filter(F.isnotnull("reading_id"))
        .groupBy("reading_id")
        .agg(F.max("ingested_at").alias("ingested_at"))
    )
    row_count = F.count("*")
    counts_df = union_all(
        [
            _count_by_day(
                bronze_df,
                deliveries=row_count,
                without_id=row_count - F.count("reading_id"),
            ),
            _count_by_day(latest_deliveries_df, due=row_count),
            _count_by_day(
                silver_df,
                stored=row_count,
                timed=F.count("read_at"),
                measured=F.count("kwh"),
            ),
        ]
    ).fillna(0)
    return counts_df.groupBy("ingest_day").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("without_id").alias("without_id"),
        (F.sum("deliveries") - F.sum("without_id") - F.sum("due")).alias("superseded"),
        F.sum("stored").alias("stored"),
        (F.sum("due") - F.sum("stored")).alias("missing"),
        (F.sum("stored") - F.sum("timed")).alias("stored_without_time"),
        (F.sum("stored") - F.sum("measured")).alias("stored_without_kwh"),
    )
