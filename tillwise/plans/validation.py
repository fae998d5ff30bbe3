"""Queries that evaluate the reliability of the mined rules."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tillwise.functions import utc
from tillwise.operators import validation
from tillwise.operators.baskets import build_dated_baskets
from tillwise.operators.mining import mine
from tillwise.operators.quality import with_significance
from tillwise.operators.rules import RULE_KEY
from tillwise.plans.inputs import (
    HOLDOUT_START,
    load_baskets,
    load_lines,
    load_and_mine_patterns,
    shown,
)
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds


def rule_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leverage, conviction and a chi-square test of independence for each rule."""
    scored_rules = with_significance(load_and_mine_patterns(spark, data_dir).rules)
    return shown(
        scored_rules,
        *RULE_KEY,
        "lift",
        "leverage",
        "conviction",
        "chi_square",
        "significant"
    )


def rule_coverage_by_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per basket size, the baskets that trigger a rule, confirm a rule, or qualify for an offer."""
    patterns = mine(load_baskets(spark, data_dir))
    return validation.coverage_by_size(patterns.baskets, patterns.rules)


def weekend_rule_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's metrics between weekday and weekend baskets."""
    patterns = mine(build_dated_baskets(load_lines(spark, data_dir)))
    is_weekend = utc.is_weekend("sold_at")
    baskets = patterns.baskets.withColumn(
        "days", when(is_weekend, "weekend").when(~is_weekend, "weekday")
    )
    return shown(
        validation.evaluate_rules_by_group(
            patterns.rules.select(*RULE_KEY), baskets, "days", ["weekday", "weekend"]
        )
    )


def rule_holdout_validation(
    spark: SparkSession,
    data_dir: str,
    test_from: dt.date = HOLDOUT_START,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Mine rules from baskets before ``test_from`` and check which still meet the thresholds on the holdout set."""
    split = validation.split_by_date(
        build_dated_baskets(load_lines(spark, data_dir)), test_from
    )
    return shown(validation.validate_on_holdout(split, thresholds))


def recommendation_hit_rate(
    spark: SparkSession, data_dir: str, test_from: dt.date = HOLDOUT_START
) -> DataFrame:
    """Mine rules from baskets before ``test_from`` and compute leave-one-out hit rates on the holdout set."""
    split = validation.split_by_date(
        build_dated_baskets(load_lines(spark, data_dir)), test_from
    )
    return validation.compute_hit_rates(
        split.later, mine(split.earlier, num_baskets=split.num_earlier).rules
    )
