"""Build the rule browser's tables for sorting, filtering, product search and plots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    stack,
    struct,
)

from tillwise.errors import SettingError
from tillwise.functions.measures import (
    by_lift,
    by_lift_and_confidence,
    round_for_comparison,
    rule_caption,
    rule_label,
)
from tillwise.functions.sets import format_itemset
from tillwise.operators.frames import with_row_number, top_n
from tillwise.operators.insights import DEFAULT_TOP_N, rank_cross_sells
from tillwise.operators.rules import filter_rules, one_product_rules
from tillwise.scratch import materialize_with_count

ITEMSET_SORT_COLUMNS = ("support", "freq", "num_items")
MAX_PAIRINGS = 10
MAX_PLOTTED_RULES = 20

# The axes of the two scatter plots, and the number of bins per unit of each measure.
SCATTER_PLOTS = (("support", "confidence"), ("confidence", "lift"))
CELLS_PER_UNIT = {"support": 1000, "confidence": 50, "lift": 10}


def with_sort_position(
    itemsets: DataFrame, sort_by: str = "support", output_col: str = "position"
) -> DataFrame:
    """Add each itemset's row number, ordered by ``sort_by`` descending."""
    if sort_by not in ITEMSET_SORT_COLUMNS:
        raise SettingError(
            f"sort_by is {sort_by!r}, but must be one of {', '.join(ITEMSET_SORT_COLUMNS)}"
        )
    return with_row_number(
        itemsets, [desc(sort_by), format_itemset("items")], output_col
    )


def build_rule_table(
    rules: DataFrame,
    min_support: float = 0.0,
    min_confidence: float = 0.0,
    min_lift: float = 0.0,
) -> DataFrame:
    """Filter the rules, then add ``rank`` by lift and the counts ``shown_rules`` and ``total_rules``."""
    rules, total_rules = materialize_with_count(rules)
    filtered_rules = filter_rules(rules, min_support, min_confidence, min_lift)
    return with_row_number(filtered_rules, by_lift(), "rank").withColumns(
        {
            "shown_rules": lit(filtered_rules.count()).cast("long"),
            "total_rules": lit(total_rules).cast("long"),
        }
    )


def filter_bounds(rules: DataFrame) -> DataFrame:
    """Return one row with the upper bounds of the support and lift filters. The lift bound is at least 1."""
    return rules.agg(
        count("*").alias("num_rules"),
        F.max("support").alias("max_support"),
        greatest(F.max("lift"), lit(1.0)).alias("max_lift"),
    )


def bin_rules_for_scatter(rules: DataFrame) -> DataFrame:
    """Bin the rules into a grid for each of the ``SCATTER_PLOTS``, so the plots scale to any number of rules.

    Returns:
        ``x_measure``, ``y_measure``, the bin's lower bounds ``x`` and ``y``, ``num_rules``, and ``best_rule``,
        the label of the highest-lift rule in the bin.
    """
    bin_start = {
        name: floor(round_for_comparison(col(name) * bins)) / bins
        for name, bins in CELLS_PER_UNIT.items()
    }
    bin_cols = ["x_measure", "y_measure", "x", "y"]
    stack_args = (
        value
        for x, y in SCATTER_PLOTS
        for value in (lit(x), lit(y), bin_start[x], bin_start[y])
    )
    best_rule = F.min(
        struct(-round_for_comparison("lift"), rule_label().alias("label"))
    )["label"]
    points = rules.select(
        "*", stack(lit(len(SCATTER_PLOTS)), *stack_args).alias(*bin_cols)
    )
    return points.groupBy(bin_cols).agg(
        count("*").alias("num_rules"), best_rule.alias("best_rule")
    )


def build_cross_sell_bars(rules: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return ``rank``, ``label``, ``confidence`` and ``lift`` of the top single-product rules, with no thresholds."""
    top_rules = rank_cross_sells(rules, limit, min_confidence=0.0, min_lift=0.0)
    return top_rules.select("rank", rule_label().alias("label"), "confidence", "lift")


def explode_antecedents(rules: DataFrame) -> DataFrame:
    """Explode each rule into one row per antecedent product, in ``product_name``."""
    return rules.withColumn("product_name", explode("antecedent"))


def search_product(
    rules: DataFrame, product_name: str, limit: int = MAX_PAIRINGS
) -> DataFrame:
    """Return the top rules whose antecedent contains the product, with ``rank`` and ``caption``."""
    matching_rules = rules.filter(array_contains("antecedent", product_name))
    return top_n(matching_rules, limit, by_lift_and_confidence()).withColumn(
        "caption", rule_caption()
    )


def search_all_products(rules: DataFrame, limit: int = MAX_PAIRINGS) -> DataFrame:
    """Return the ``search_product`` results for every ``product_name`` that appears in an antecedent."""
    top_rules = top_n(
        explode_antecedents(rules), limit, by_lift_and_confidence(), by=["product_name"]
    )
    return top_rules.withColumn("caption", rule_caption())


def list_search_options(itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """List the frequent products with their ``position`` by name and ``num_rules``, the number of matching rules."""
    products = itemsets.filter(col("num_items") == 1).select(
        col("items")[0].alias("product_name")
    )
    counts = (
        explode_antecedents(rules)
        .groupBy("product_name")
        .agg(count("*").alias("num_rules"))
    )
    return (
        with_row_number(products, ["product_name"], "position")
        .join(counts, "product_name", "left")
        .fillna(0, "num_rules")
    )


def select_plot_edges(rules: DataFrame, limit: int = MAX_PLOTTED_RULES) -> DataFrame:
    """Return ``src``, ``dst`` and ``weight`` (lift) of the single-product rules among the top ``limit`` by lift."""
    return one_product_rules(top_n(rules, limit, by_lift())).select(
        col("trigger_product").alias("src"),
        col("consequent").alias("dst"),
        col("lift").alias("weight"),
    )
