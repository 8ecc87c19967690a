"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from sluice.monitoring.jobs import load_concurrency_peaks
from sluice.monitoring.timeline import hourly_peaks
from sluice.operators import traversal
from sluice.operators.joins import lookup_join
from sluice.plans import jobs
from sluice.plans.dated_gate import load_date_readiness
from sluice.plans.gate import readiness
from tests.support import at, settings

# Lower the thresholds so AQE treats a partition of a few thousand rows as skewed.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def final_plan(spark, capsys):
    def get_executed_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def skewed(spark):
    key_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    name_col = F.md5(F.bin("id"))
    return spark.range(0, 30_000, 1, 8).select(
        name_col.alias("name"), key_col.alias("key")
    )


def test_gate_prunes_each_scan_to_two_columns(spark, data_dir, final_plan):
    plan = final_plan(jobs.readiness_all(spark, data_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == [
        "silver_table_name:string,bronze_tables:string",
        "table_name:string,load_status:string",
    ]


def test_single_target_gate_pushes_down_filters_to_both_scans(
    spark, data_dir, final_plan
):
    plan = final_plan(jobs.readiness_one(spark, data_dir))
    assert "EqualTo(silver_table_name,sv_ops_overview)" in plan
    assert "In(table_name, [" in plan


@pytest.mark.parametrize("job", [jobs.readiness_for_load_date, jobs.readiness_backfill])
def test_dated_gates_push_down_date_filter(spark, data_dir, final_plan, job):
    assert "LessThan(end_time," in final_plan(job(spark, data_dir))


def test_semi_join_filters_unrequested_completions_before_lookup(
    spark, data_dir, final_plan
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(jobs.readiness_for_load_date(spark, data_dir))
    # The aggregate feeds the join directly, with no shuffle or sort in between.
    assert re.search(
        r"ShuffledHashJoin.*LeftSemi.*\n.*HashAggregate.*\[min\(end_time", plan
    )


@pytest.mark.usefixtures("many_partitions")
def test_load_date_gate_uses_skew_join_for_hot_source(spark, skewed, final_plan):
    load_date = F.when(F.col("key") == "hot", at(days=0).date()).otherwise(
        at(days=1).date()
    )
    dependencies_df = skewed.select("name", F.to_json(F.array("key")), load_date)
    status_df = skewed.select("key", F.lit("Completed"), F.lit(at(hours=1)))
    with settings(spark, SKEW_JOIN_CONF):
        readiness_df = load_date_readiness(
            dependencies_df.toDF("silver_table_name", "bronze_tables", "load_date"),
            status_df.toDF("table_name", "load_status", "end_time"),
        )
        assert "skew=true" in final_plan(readiness_df)


def test_peaks_shuffle_start_and_end_events_only_by_minute(spark, data_dir, final_plan):
    plan = final_plan(load_concurrency_peaks(spark, data_dir))
    # Expect one shuffle each by load, minute, hour and layer.
    assert plan.count("Exchange hashpartitioning") == 4


@pytest.mark.parametrize(
    "start",
    ["id % 61 * 86400", "if(id % 5 = 0, 0, id * 60)"],
    ids=["nightly", "one hot instant"],
)
def test_peaks_aggregate_simultaneous_starts_before_sorting(spark, final_plan, start):
    logs_df = spark.range(30_000).selectExpr(
        "'bronze' AS layer",
        "string(id) AS table_name",
        f"timestamp_seconds({start}) AS start_time",
        f"timestamp_seconds({start} + id + 1) AS end_time",
    )
    # Pre-aggregating by timestamp adds a separate shuffle.
    assert re.search(
        r"Exchange hashpartitioning\([^()]*\btime#", final_plan(hourly_peaks(logs_df))
    )


def test_gate_uses_skew_join_for_hot_source(spark, skewed, final_plan):
    dependencies_df = skewed.select("name", F.to_json(F.array("key")))
    status_df = skewed.select("key", F.lit("Completed")).toDF(
        "table_name", "load_status"
    )
    with settings(spark, SKEW_JOIN_CONF):
        readiness_df = readiness(
            dependencies_df.toDF("silver_table_name", "bronze_tables"), status_df
        )
        assert "skew=true" in final_plan(readiness_df)


def test_traversal_uses_skew_join_for_high_degree_node(
    spark, skewed, walk_steps, final_plan
):
    seeds_df = skewed.select("key", F.lit("bz")).distinct().toDF("node", "origin")
    with settings(spark, SKEW_JOIN_CONF):
        traversal.traverse_downstream(skewed.toDF("node", "upstream"), seeds_df)
        assert "skew=true" in final_plan(walk_steps[1][0])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partitions_unlike_plain_join(
    spark, skewed, final_plan, how
):
    counts_df = skewed.groupBy("key").count()
    with settings(spark, SKEW_JOIN_CONF):
        plain_plan, lookup_plan = (
            final_plan(joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:])))
            for joined_df in (
                skewed.join(counts_df, "key", how),
                lookup_join(skewed, counts_df, "key", how),
            )
        )
    assert "skew=true" not in plain_plan
    assert "skew=true" in lookup_plan
