"""Tests for job execution: scans, broadcasts, intermediate storage and fault tolerance."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    get_reference_sql,
)
from tillwise import SettingError, scratch
from tillwise.operators.frames import with_row_number, top_n
from tillwise.plans.inputs import load_baskets
from tillwise.plans.registry import QUERIES
from tillwise.sources.tables import inline_table


def test_load_baskets_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, small_dir, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(load_baskets(spark, small_dir))
    assert (
        "struct<transaction_id:string,product_id:string,product_name:string,quantity:int,price:double>"
        in plan
    )
    assert "GreaterThan(quantity,0)" in plan and "GreaterThan(price,0.0)" in plan
    assert plan.count("Exchange") == 1 and "partial_collect_set" in plan


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n(
            spark.range(9).withColumn("group", col("id") > 2), 2, ["id"], by=["group"]
        )
    )
    assert "Partial" in plan.split("Exchange")[1]


@pytest.mark.parametrize("store", [scratch.materialize, scratch.spool])
def test_rows_are_numbered_across_partitions(spark, set_conf, store):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = random.Random(0).sample(range(1000), 200)
    numbered_df = with_row_number(
        inline_table(spark, "value int", zip(values)),
        [desc("value")],
        "position",
        store=store,
    )
    assert_same_rows(
        numbered_df.select("position", "value"),
        enumerate(sorted(values, reverse=True), start=1),
    )


def test_only_small_lookup_tables_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1000)
    small_plan, large_plan = (
        get_physical_plan(
            spark.range(9).join(scratch.prepare_lookup_table(spark.range(n)), "id")
        )
        for n in (10, 1000)
    )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan


@pytest.mark.parametrize(
    "name",
    [
        "checkout_recommendations",
        "rule_lookup_counts",
        "similar_products",
        "monthly_rules",
    ],
)
def test_queries_match_reference_with_broadcast_disabled(
    spark, shop_dir, monkeypatch, set_conf, name
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tillwise.operators.containment.LONG_BASKET", 3)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        QUERIES[name](spark, shop_dir), shop_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("store", [scratch.materialize, scratch.spool])
def test_task_retry_does_not_double_count_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    materialized_df, num_rows = scratch.materialize_with_count(
        spark.range(100).mapInArrow(fail_first_attempt, "id bigint"), store
    )
    assert num_rows == materialized_df.count() == 100


@pytest.mark.parametrize(
    "name",
    [
        "association_rules",
        "next_basket_transitions",
        "high_revenue_itemsets",
        "stream_pair_counts",
    ],
)
def test_queries_recover_from_repeated_shuffle_output_loss(
    spark, small_dir, losing_executors, name
):
    assert_matches_sql(
        QUERIES[name](spark, small_dir), small_dir, get_reference_sql(QUERIES[name])
    )


def test_intermediate_results_use_checkpoint_dir_and_cleanup_removes_only_spools(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_spooled", [])
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    checkpointed_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    assert (
        list(checkpoint_dir.glob("*/rdd-*"))
        and str(checkpoint_dir) in scratch.spool(checkpointed_df).inputFiles()[0]
    )
    scratch.remove_spools(spark)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(Mock(sparkContext=spark_context, conf={}))
