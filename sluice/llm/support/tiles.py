"""Cogroup index members and query probes by cell for tiled pairwise comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.support.arrays import find_run_starts
from sluice.llm.support.tasks import Batches, map_batches
from sluice.operators.joins import lookup_join, union_all
from sluice.scratch import materialize_to_parquet
from sluice.session import get_shuffle_partitions

SIDES = ("member", "probe")
TILE_KEYS = ("cell", "member_part", "probe_part")


def compare_in_tiles(
    members_df: DataFrame,
    probes_df: DataFrame,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], Batches],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Call ``compare(members, probes)`` per tile, covering each pair in a ``cell`` exactly once.

    A cell with more than ``tile_rows`` rows on either side is salted into a grid of tiles of about
    that size, which are distributed across tasks. Pairs are never materialized as rows. Both
    inputs are scanned twice.
    """
    dfs_by_side = dict(zip(SIDES, (members_df, probes_df)))
    side_flags_df = union_all(
        df.select("cell", F.lit(1).alias(side)) for side, df in dfs_by_side.items()
    )
    skewed_cells_df = materialize_to_parquet(
        side_flags_df.groupBy("cell")
        .agg(
            *(
                F.ceil(F.count(side) / tile_rows).alias(f"{side}_parts")
                for side in SIDES
            )
        )
        .filter(F.greatest("member_parts", "probe_parts") > 1)
    )

    def assign_tiles(this_side: str, other_side: str) -> DataFrame:
        side_df = lookup_join(
            dfs_by_side[this_side].select("cell", F.struct("*").alias(this_side)),
            skewed_cells_df,
            "cell",
            "left",
        )
        num_parts, num_other_parts = (
            F.coalesce(f"{side}_parts", F.lit(1)) for side in (this_side, other_side)
        )
        return side_df.filter(num_other_parts > 0).select(
            "cell",
            this_side,
            F.pmod(F.xxhash64(this_side), num_parts).alias(f"{this_side}_part"),
            F.explode(F.sequence(F.lit(0), num_other_parts - 1)).alias(
                f"{other_side}_part"
            ),
        )

    def compare_tiles(batches: Batches) -> Batches:
        for tile in _rebatch_by_tile(batches):
            side_batches = [
                pa.RecordBatch.from_struct_array(tile[side].drop_null())
                for side in SIDES
            ]
            if all(batch.num_rows for batch in side_batches):
                yield from compare(*side_batches)

    salted_df = union_all(
        [assign_tiles("member", "probe"), assign_tiles("probe", "member")]
    )
    # Tiles are compute-heavy for their size, so set the partition count to prevent AQE coalescing.
    tiled_df = salted_df.repartition(
        get_shuffle_partitions(salted_df.sparkSession), *TILE_KEYS
    )
    return map_batches(tiled_df.sortWithinPartitions(*TILE_KEYS), compare_tiles, schema)


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Regroup batches that are sorted by tile into one batch per tile."""

    def iter_tile_chunks() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in TILE_KEYS]
            for start, end in pairwise([*find_run_starts(*keys), batch.num_rows]):
                yield [key[start] for key in keys], batch[start:end]

    for _, group in groupby(iter_tile_chunks(), key=itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in group])
