"""Corpus table access and settings shared by the jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.mixing import MixResult, mix_sources, round_robin_weights
from sluice.sources.inputs import Inputs, read_location

END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table under ``data_dir``, or a catalog table given ``catalog:<database>``."""
    return read_location(spark, Inputs(spark, data_dir).location(name))


def build_standard_mix(documents: DataFrame, size: Column) -> MixResult:
    """Resample by ``source`` to 1.5x the corpus size, with at most two copies per document."""
    return mix_sources(
        documents,
        F.array("source"),
        size,
        round_robin_weights(*SOURCE_WEIGHTS),
        scale=MIX_SCALE,
        max_copies=MAX_COPIES,
    )
