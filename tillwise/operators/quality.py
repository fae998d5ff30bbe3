"""Evaluate and summarize mined patterns using the itemset and rule tables, without rescanning the baskets."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tillwise.errors import SettingError
from tillwise.functions.measures import round_for_report
from tillwise.operators.frames import combine_single_rows
from tillwise.operators.mining import mine
from tillwise.operators.rules import RULE_COLUMNS, RULE_KEY, derive_rules
from tillwise.scratch import materialize
from tillwise.thresholds import Thresholds

# Chi-square critical value for one degree of freedom at the 5% significance level.
CHI_SQUARE_5_PERCENT = 3.841


def rule_quality(rules: DataFrame) -> DataFrame:
    """Return one row with rule counts, average measures and maximum lift. Measures are null if there are no rules."""
    return rules.agg(
        count("*").alias("num_association_rules"),
        *(
            round_for_report(avg(name)).alias(f"avg_{name}")
            for name in ("support", "confidence", "lift")
        ),
        round_for_report(F.max("lift")).alias("max_lift"),
        count_if(col("lift") > 1).alias("rules_with_lift_above_1"),
    )


def with_significance(
    rules: DataFrame, critical_value: float = CHI_SQUARE_5_PERCENT
) -> DataFrame:
    """Add ``leverage``, ``conviction`` and ``chi_square`` columns, and a ``significant`` flag for the test result."""
    p, q = (
        col(name) / col("num_baskets")
        for name in ("antecedent_freq", "consequent_freq")
    )
    leverage = col("support") - p * q
    chi_square = try_divide(
        col("num_baskets") * leverage * leverage, p * (1 - p) * q * (1 - q)
    )
    return rules.withColumns(
        {
            "leverage": leverage,
            "conviction": try_divide(1 - q, 1 - col("confidence")),
            "chi_square": chi_square,
            "significant": coalesce(chi_square > critical_value, lit(False)),
        }
    )


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal ``freq``, flagged ``maximal`` if no superset is frequent.

    Checking immediate supersets is sufficient for both properties because support is anti-monotone.
    """
    supersets = (
        itemsets.filter(col("num_items") > 1)
        .withColumn("member", explode("items"))
        .groupBy(array_remove("items", col("member")).alias("items"))
        .agg(F.max("freq").alias("superset_freq"))
    )
    return (
        itemsets.join(supersets, "items", "left")
        .withColumn("maximal", col("superset_freq").isNull())
        .filter(col("maximal") | (col("superset_freq") < col("freq")))
        .drop("superset_freq")
    )


def derive_non_redundant_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return rules with higher confidence than every more general rule, with the margin as ``improvement``."""
    all_rules = materialize(derive_rules(itemsets, min_confidence=0.0))
    general_rules = all_rules.select(
        col("antecedent").alias("part"),
        "consequent",
        col("confidence").alias("part_confidence"),
    )
    # The empty antecedent has no match in the join; its confidence is the support of the consequent.
    baseline = F.max(
        coalesce("part_confidence", col("consequent_freq") / col("num_baskets"))
    )
    return (
        all_rules.filter(col("confidence") >= min_confidence)
        .withColumn("part", explode(_proper_subsets("antecedent")))
        .join(general_rules, ["part", "consequent"], "left")
        .groupBy(*RULE_COLUMNS)
        .agg((col("confidence") - baseline).alias("improvement"))
        .filter(col("improvement") > 0)
    )


def diff_rules(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two rule tables, returning an ``action`` (insert, update or delete) and old and new measures."""
    old, new = (
        rules.select(
            *RULE_KEY,
            *(col(name).alias(f"{side}_{name}") for name in ("confidence", "lift")),
        )
        for side, rules in (("old", old), ("new", new))
    )
    action = (
        when(isnull("old_lift"), "insert")
        .when(isnull("new_lift"), "delete")
        .otherwise("update")
    )
    return old.join(new, list(RULE_KEY), "full").select(
        *RULE_KEY,
        action.alias("action"),
        "old_confidence",
        "old_lift",
        "new_confidence",
        "new_lift",
    )


def sweep_thresholds(
    baskets: DataFrame, supports: Sequence[float], confidences: Sequence[float]
) -> DataFrame:
    """Count itemsets and rules for each support and confidence pair. Counts are null for out-of-range pairs.

    The baskets are mined once, at the lowest valid thresholds. Stricter settings are evaluated by filtering the result.
    """
    settings = list(product(sorted(supports), sorted(confidences)))
    valid_settings = {
        idx: setting
        for idx, setting in enumerate(settings, start=1)
        if _are_valid_thresholds(*setting)
    }
    min_thresholds = (
        min((setting[axis] for setting in valid_settings.values()), default=1.0)
        for axis in (0, 1)
    )
    patterns = mine(baskets.select("items"), Thresholds(*min_thresholds))

    def count_per_setting(conditions: dict[int, Column]) -> Column:
        counts = {idx: count_if(condition) for idx, condition in conditions.items()}
        return array(
            *(counts.get(idx, lit(None)) for idx in range(1, len(settings) + 1))
        ).cast("array<long>")

    frequent = {
        idx: col("support") >= support for idx, (support, _) in valid_settings.items()
    }
    confident = {
        idx: frequent[idx] & (col("confidence") >= min_conf)
        for idx, (_, min_conf) in valid_settings.items()
    }
    totals = combine_single_rows(
        patterns.itemsets.agg(count_per_setting(frequent).alias("itemsets")),
        patterns.rules.agg(count_per_setting(confident).alias("rules")),
    )
    rows = (
        struct(
            lit(idx).cast("long").alias("setting"),
            lit(float(support)).alias("min_support"),
            lit(float(confidence)).alias("min_confidence"),
            lit(idx in valid_settings).alias("accepted"),
            element_at("itemsets", idx).alias("num_itemsets"),
            element_at("rules", idx).alias("num_rules"),
        )
        for idx, (support, confidence) in enumerate(settings, start=1)
    )
    return totals.select(inline(array(*rows)))


def _are_valid_thresholds(min_support: float, min_confidence: float) -> bool:
    try:
        Thresholds(min_support, min_confidence)
    except SettingError:
        return False
    return True


def _proper_subsets(items: str) -> Column:
    """Return all proper subsets. Subsets of a frequent itemset are frequent, so the itemset count bounds the size."""
    masks = sequence(lit(0), F.pow(2, size(items)).cast("long") - 2)
    return transform(
        masks,
        lambda mask: F.filter(items, lambda _, position: bit_get(mask, position) == 1),
    )
