"""Queries that run an initial table load from the purchases and then apply updates from the line feed."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.itemset_store import ItemsetStore
from tillwise.jobs.maintenance import CleanLineTable, PublishedRules
from tillwise.operators.baskets import build_baskets
from tillwise.operators.cleaning import LINE_KEY
from tillwise.operators.mining import mine
from tillwise.plans.inputs import load_lines, load_and_mine_patterns, shown
from tillwise.scratch import new_scratch_path
from tillwise.sources.tables import read_table
from tillwise.thresholds import SLICE_THRESHOLDS


def clean_lines_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected feed lines into the clean line table, recording the action per key."""
    table = CleanLineTable(spark, output_dir or new_scratch_path(spark, "clean-lines"))
    table.load(load_lines(spark, data_dir))
    table.upsert(read_table(spark, data_dir, "line_feed"))
    return table.read().select(
        *LINE_KEY, "product_name", "quantity", "price", "delivery_id", "action"
    )


def incremental_itemset_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh saved baskets and itemsets from the feed, and report which itemsets were added, removed or retained."""
    store = ItemsetStore(spark, output_dir or new_scratch_path(spark, "itemsets"))
    store.load(load_lines(spark, data_dir))
    return shown(store.refresh(read_table(spark, data_dir, "line_feed")))


def rule_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish rules mined from the purchases, replace them with rules from the feed, and return the change log."""
    published_rules = PublishedRules(
        spark, output_dir or new_scratch_path(spark, "published-rules")
    )
    published_rules.publish(
        0, load_and_mine_patterns(spark, data_dir, SLICE_THRESHOLDS).rules
    )
    feed_patterns = mine(
        build_baskets(read_table(spark, data_dir, "line_feed")), SLICE_THRESHOLDS
    )
    return shown(published_rules.publish(1, feed_patterns.rules))
