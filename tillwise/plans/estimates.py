"""Approximate queries that trade a known margin of error for speed."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import estimates
from tillwise.operators.baskets import build_baskets, valued_baskets
from tillwise.operators.mining import mine
from tillwise.plans.inputs import load_baskets, load_lines, shown
from tillwise.scratch import new_scratch_path
from tillwise.sources.tables import save_table


def approx_overview_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a sketch per month, and estimate distinct transactions, customers and products from the saved sketches."""
    sketch_dir = output_dir or new_scratch_path(spark, "overview")
    sketches = save_table(
        estimates.monthly_sketches(load_lines(spark, data_dir)),
        sketch_dir,
        "monthly_sketches",
    )
    return estimates.estimate_distinct_counts(sketches)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper quantiles of basket size and value."""
    return estimates.estimate_monthly_basket_quantiles(
        valued_baskets(load_lines(spark, data_dir))
    )


def sampled_itemsets(
    spark: SparkSession, data_dir: str, sample_size: int = estimates.SAMPLE_BASKETS
) -> DataFrame:
    """Estimate frequent itemsets from a sample of whole baskets. The sample size does not grow with the input."""
    sample = build_baskets(
        estimates.sample_transactions(load_lines(spark, data_dir), sample_size)
    )
    return shown(
        mine(sample).itemsets, "items", "num_items", "support"
    ).withColumnRenamed("support", "est_support")


def approx_inseparable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are usually bought together, regardless of support, without counting all pairs."""
    return estimates.find_similar_pairs(load_baskets(spark, data_dir))
