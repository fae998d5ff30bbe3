"""Evaluate rules on baskets from other periods, other weekdays, or the training data."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillwise.functions import utc
from tillwise.functions.measures import rule_measures
from tillwise.functions.sets import set_size
from tillwise.operators.containment import count_sets
from tillwise.operators.frames import evaluate_once, combine_single_rows, union_by_name
from tillwise.operators.mining import mine
from tillwise.operators.offers import contains_consequent, index_rules
from tillwise.operators.rules import RULE_KEY
from tillwise.scratch import materialize, materialize_with_metrics, spool
from tillwise.thresholds import Thresholds


@dataclass(frozen=True)
class TimeSplit:
    """Materialized baskets before a split date, their row count, and the baskets on or after that date."""

    earlier: DataFrame
    num_earlier: int
    later: DataFrame


def split_by_date(baskets: DataFrame, split_date: dt.date) -> TimeSplit:
    """Split baskets at the start of ``split_date`` in UTC. Baskets with a null ``sold_at`` are excluded."""
    is_earlier = col("sold_at") < utc.start_of_day(split_date)
    baskets, totals = materialize_with_metrics(
        baskets, spool, earlier=count_if(is_earlier)
    )
    return TimeSplit(
        baskets.filter(is_earlier), totals["earlier"], baskets.filter(~is_earlier)
    )


def evaluate_rules_by_group(
    rules: DataFrame, baskets: DataFrame, by: str, groups: Sequence[str]
) -> DataFrame:
    """Add each rule's support, confidence and lift per group of materialized baskets, without applying thresholds.

    Args:
        by: the basket column to group by.
        groups: the group values to report. Each adds three columns, such as ``weekend_lift``.
    """
    rules = materialize(rules)
    items_by_role = {
        "freq": sort_array(array_append("antecedent", col("consequent"))),
        "antecedent_freq": col("antecedent"),
        "consequent_freq": array("consequent"),
    }
    rule_itemsets = rules.select(
        *RULE_KEY, *(items.alias(role) for role, items in items_by_role.items())
    )
    rule_itemsets = rule_itemsets.unpivot(
        list(RULE_KEY), list(items_by_role), "role", "items"
    )
    sizes = baskets.agg(
        *(count_if(col(by) == group).alias(group) for group in groups)
    ).first()

    def sum_freq(group: str, role: str) -> Column:
        return F.sum(
            when((col(by) == group) & (col("role") == role), col("freq")).otherwise(0)
        )

    measures = (
        measure.alias(f"{group}_{name}")
        for group in groups
        for name, measure in rule_measures(
            *(sum_freq(group, role) for role in items_by_role), lit(sizes[group])
        ).items()
    )
    counts = rule_itemsets.join(count_sets(baskets, rule_itemsets, by), "items", "left")
    return rules.join(counts.groupBy(*RULE_KEY).agg(*measures), list(RULE_KEY))


def validate_on_holdout(split: TimeSplit, thresholds: Thresholds) -> DataFrame:
    """Mine rules on the earlier baskets and evaluate on the later ones; ``holds`` flags those that meet thresholds."""
    rules = mine(split.earlier, thresholds, num_baskets=split.num_earlier).rules
    trained = rules.select(
        *RULE_KEY,
        col("confidence").alias("train_confidence"),
        col("lift").alias("train_lift"),
    )
    holds = (col("test_support") >= thresholds.min_support) & (
        col("test_confidence") >= thresholds.min_confidence
    )
    evaluated = evaluate_rules_by_group(
        trained, split.later.withColumn("period", lit("test")), "period", ["test"]
    )
    return evaluated.withColumn("holds", coalesce(holds, lit(False)))


def coverage_by_size(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Count baskets per size: total, matching a rule, and with its consequent present (confirmed) or absent (offer)."""
    sized_baskets = baskets.withColumn("num_items", set_size("items"))
    matched = (
        index_rules(rules)
        .match(sized_baskets)
        .groupBy("transaction_id", "num_items")
        .agg(
            bool_or(contains_consequent()).alias("confirmed"),
            bool_or(~contains_consequent()).alias("open"),
        )
    )
    return (
        union_by_name(
            [sized_baskets.select("num_items", lit(True).alias("is_basket")), matched]
        )
        .groupBy("num_items")
        .agg(
            count("is_basket").alias("baskets"),
            count("confirmed").alias("matched_baskets"),
            count_if("confirmed").alias("confirmed_baskets"),
            count_if("open").alias("offer_baskets"),
        )
    )


def compute_hit_rates(
    baskets: DataFrame, rules: DataFrame, cutoffs: Sequence[int] = (1, 3, 10)
) -> DataFrame:
    """Compute the leave-one-out hit rate at ``k``: how often a basket's held-out product is ranked in the top ``k``.

    Rules are matched against full baskets rather than once per held-out product. A held-out product is recommended
    by the matched rules that have it as their consequent. It is outranked by higher-ranked rules whose consequent is
    not in the basket and whose antecedent does not contain the held-out product.
    """
    baskets = baskets.filter(size("items") > 1).select("transaction_id", "items")
    index = index_rules(rules)
    recoverable = (
        index.match(baskets)
        .filter(contains_consequent())
        .groupBy("transaction_id", col("consequent").alias("hidden"))
        .agg(F.max("compared_lift").alias("hidden_lift"))
        .groupBy("transaction_id")
        .agg(collect_list(struct("hidden", "hidden_lift")).alias("recoverable"))
    )
    lift = col("compared_lift")
    consequent = col("consequent")
    held_out = col("hidden")
    sorts_before = (lift > col("hidden_lift")) | (
        (lift == col("hidden_lift")) & (consequent < held_out)
    )
    outranks = col("is_open") & sorts_before & ~array_contains("antecedent", held_out)
    ranks = (
        index.match(baskets.join(recoverable.hint("merge"), "transaction_id"))
        .withColumn("is_open", evaluate_once(~contains_consequent()))
        .select("*", inline("recoverable"))
        .filter(outranks | (consequent == held_out))
        .groupBy("transaction_id", "hidden")
        .agg(count_distinct("consequent").alias("rank"))
    )
    hits = (
        struct(lit(k).cast("long").alias("k"), count_if(col("rank") <= k).alias("hits"))
        for k in cutoffs
    )
    totals = combine_single_rows(
        baskets.agg(coalesce(F.sum(size("items")), lit(0)).alias("trials")),
        ranks.agg(array(*hits).alias("hits")),
    )
    per_cutoff = totals.select("trials", inline("hits"))
    return per_cutoff.select(
        "k", "trials", "hits", try_divide("hits", "trials").alias("hit_rate")
    )
