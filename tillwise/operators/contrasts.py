"""Compare rules across shops and detect change points in itemset support over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    length,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillwise.functions import utc
from tillwise.functions.measures import round_for_comparison, rule_measures
from tillwise.functions.validity import is_valid_line
from tillwise.operators.baskets import aggregate_baskets
from tillwise.operators.containment import count_sets
from tillwise.operators.itemsets import mine_itemsets_per_group
from tillwise.operators.mining import mine
from tillwise.operators.rules import RULE_COLUMNS, RULE_KEY, derive_rules
from tillwise.scratch import (
    materialize_with_count,
    prepare_lookup_table,
    materialize,
    spool,
)
from tillwise.thresholds import DEFAULT_THRESHOLDS, SLICE_THRESHOLDS, Thresholds


def mine_rules_by_shop(
    lines: DataFrame, thresholds: Thresholds = SLICE_THRESHOLDS
) -> DataFrame:
    """Mine rules per ``shop``, adding each rule's shop count and its confidence and lift across all other shops.

    Baskets are keyed by shop and transaction id. Counts for the other shops are global counts minus the shop's own.
    """
    basket_key = concat_ws(":", length("shop"), "shop", "transaction_id")
    baskets = aggregate_baskets(
        lines.filter(is_valid_line()).withColumn("transaction_id", basket_key),
        shop=F.min("shop"),
    )
    baskets, num_baskets = materialize_with_count(baskets, spool)
    itemsets = mine_itemsets_per_group(baskets, "shop", thresholds)
    rules = materialize(derive_rules(itemsets, thresholds.min_confidence, by=["shop"]))

    itemset_exprs = {
        "freq": sort_array(array_append("antecedent", col("consequent"))),
        "antecedent_freq": col("antecedent"),
        "consequent_freq": array("consequent"),
    }
    global_counts = prepare_lookup_table(
        count_sets(
            baskets,
            rules.select(explode(array(*itemset_exprs.values())).alias("items")),
        )
    )
    comparison = rules.join(
        rules.groupBy(*RULE_KEY).agg(count("*").alias("shops_with_rule")),
        list(RULE_KEY),
    )
    for name, items in itemset_exprs.items():
        comparison = comparison.withColumn("items", items).join(
            global_counts.toDF("items", f"all_{name}"), "items"
        )
    other_measures = rule_measures(
        *(col(f"all_{name}") - col(name) for name in itemset_exprs),
        num_baskets - col("num_baskets"),
    )
    measure_cols = (
        other_measures[name].alias(f"other_{name}") for name in ("confidence", "lift")
    )
    return comparison.select("shop", *RULE_COLUMNS, "shops_with_rule", *measure_cols)


def detect_change_points(
    baskets: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the UTC day with the largest support shift for each frequent multi-item itemset in the dated baskets.

    The before/after difference is weighted by ``sqrt(w * (1 - w))`` for a fraction ``w`` of earlier baskets, which
    downweights outlier days at either end. Ties go to the earliest day. With a single day, all four values are null.
    """
    patterns = mine(
        baskets.select(utc.day("sold_at").alias("day"), "items").dropna(), thresholds
    )
    itemsets = patterns.itemsets.filter("num_items > 1").select("items", "freq")
    num_baskets = patterns.num_baskets
    # The array has one entry per day with baskets, so its size does not depend on basket volume.
    daily_totals = (
        patterns.baskets.groupBy("day")
        .count()
        .agg(collect_list(struct("day", "count")))
        .scalar()
    )
    daily_counts = count_sets(patterns.baskets, itemsets, by="day").withColumnRenamed(
        "freq", "hits"
    )
    time_series = (
        itemsets.select("*", inline(daily_totals))
        .join(daily_counts, ["items", "day"], "left")
        .fillna(0, "hits")
    )

    prior_days_window = (
        Window.partitionBy("items")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    time_series = time_series.withColumns(
        {name: F.sum(name).over(prior_days_window) for name in ("count", "hits")}
    )
    support_before = col("hits") / col("count")
    support_after = (col("freq") - col("hits")) / (num_baskets - col("count"))
    fraction_before = try_divide("count", lit(num_baskets))
    score = F.abs(support_after - support_before) * sqrt(
        fraction_before * (1 - fraction_before)
    )
    fields = {
        "change_day": col("day"),
        "support_before": support_before,
        "support_after": support_after,
        "score": score,
    }
    split_struct = struct(*(value.alias(name) for name, value in fields.items()))
    best_split = min_by(
        split_struct,
        when(score.isNotNull(), struct(-round_for_comparison(score), "day")),
    )
    return (
        time_series.groupBy("items")
        .agg(best_split.alias("best"))
        .select("items", "best.*")
    )
