"""Dashboard queries over the saved results of a completed mining run."""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, stack
from pyspark.sql.types import StructType

from tillwise.network.links import compute_node_degrees
from tillwise.operators import browsing
from tillwise.operators.categories import category_links
from tillwise.operators.frames import with_row_number, combine_single_rows
from tillwise.operators.insights import (
    DEFAULT_TOP_N,
    rank_combinations,
    rank_best_sellers,
    filter_insights_by_type,
)
from tillwise.operators.rules import RULE_COLUMNS, filter_rules
from tillwise.sources import files, results
from tillwise.sources.purchases import read_purchases
from tillwise.sources.results import ResultsFolder

logger = logging.getLogger(__name__)

_ITEMSET_COLUMNS = ("items", "num_items", "freq", "support")


def read_summary_fields(spark: SparkSession, results_dir: str) -> DataFrame:
    """Unpivot the saved summary into ``field``, ``value`` and ``shown``. Returns no rows if the summary is missing.

    ``shown`` is the value cast to a string. The numeric ``value`` is null for string fields and for the fit time,
    which varies between runs.
    """
    summary = ResultsFolder(spark, results_dir).read_optional(results.SUMMARY)
    stack_args = []
    for field in summary.schema:
        is_struct = isinstance(field.dataType, StructType)
        for field_path in (
            [f"{field.name}.{name}" for name in field.dataType.names]
            if is_struct
            else [field.name]
        ):
            value = (
                col(field_path)
                if is_struct and not field_path.endswith(results.FIT_TIME)
                else lit(None)
            )
            stack_args += [
                lit(field_path),
                value.cast("double"),
                col(field_path).cast("string"),
            ]
    return summary.select(
        stack(lit(len(stack_args) // 3), *stack_args).alias("field", "value", "shown")
    )


def read_scaling_report(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read the scaling report and add a ``position`` ordered by size. Logs a warning if it is missing or empty."""
    report = ResultsFolder(spark, results_dir).read_optional(results.SCALING_REPORT)
    if report.isEmpty():
        logger.warning(
            "There is no scaling report in %s; run the scaling study first", results_dir
        )
    return with_row_number(report, report.columns, "position").select(
        "position", *report.columns
    )


class Dashboard:
    """Provides one query method per dashboard panel. Ranked results are returned in rank order.

    Raises:
        MissingResultsError: on construction, if the itemset or rule report is missing or incomplete.
    """

    def __init__(self, spark: SparkSession, results_dir: str) -> None:
        self._folder = ResultsFolder(spark, results_dir)
        self._folder.require(results.ITEMSET_REPORT, results.RULE_REPORT)

    def overview(
        self, dataset: str | None = None, multiline: bool = False
    ) -> DataFrame:
        """Return a single row of key metrics from the reports and the raw dataset.

        If the dataset is unavailable, the raw counts fall back to the summary's clean counts. If the summary
        is missing, the metrics that depend on it are null.
        """
        spark, folder = self._folder.spark, self._folder
        summary = folder.read_optional(results.SUMMARY)
        clean_counts = raw_counts = summary.select(
            "dataset.num_transactions", "dataset.num_unique_products"
        )
        if dataset is not None and files.has_glob_match(spark, dataset):
            count_exprs = (
                count_distinct(nullif(name, lit("")))
                for name in ("transaction_id", "product_name")
            )
            raw_counts = read_purchases(spark, dataset, multiline).agg(*count_exprs)
        return combine_single_rows(
            raw_counts.toDF("raw_transactions", "raw_products"),
            clean_counts.toDF("clean_transactions", "clean_products"),
            folder.read(results.ITEMSET_REPORT).agg(count("*").alias("num_itemsets")),
            folder.read(results.RULE_REPORT).agg(count("*").alias("num_rules")),
            summary.select("parameters.*").toDF("min_support", "min_confidence"),
        )

    def itemsets(self, sort_by: str = "support") -> DataFrame:
        """Return all frequent itemsets in descending order of ``support``, ``freq`` or ``num_items``."""
        ranked_itemsets = browsing.with_sort_position(self._itemsets, sort_by)
        return ranked_itemsets.select("position", *_ITEMSET_COLUMNS).orderBy("position")

    def rules(
        self,
        min_support: float = 0.0,
        min_confidence: float = 0.0,
        min_lift: float = 0.0,
    ) -> DataFrame:
        """Return the filtered rules ranked by lift, with the filtered and total rule counts."""
        ranked_rules = browsing.build_rule_table(
            self._rules, min_support, min_confidence, min_lift
        )
        return ranked_rules.select(
            "rank", *RULE_COLUMNS, "shown_rules", "total_rules"
        ).orderBy("rank")

    def filter_bounds(self) -> DataFrame:
        """Return the upper bounds for the rule filters."""
        return browsing.filter_bounds(self._rules)

    def scatter(
        self,
        min_support: float = 0.0,
        min_confidence: float = 0.0,
        min_lift: float = 0.0,
    ) -> DataFrame:
        """Bin the filtered rules for the two scatter plots."""
        return browsing.bin_rules_for_scatter(
            filter_rules(self._rules, min_support, min_confidence, min_lift)
        )

    def top_products(self, limit: int = DEFAULT_TOP_N) -> DataFrame:
        """Return the top products by basket count."""
        return rank_best_sellers(self._itemsets, limit).select(
            "rank", *_ITEMSET_COLUMNS
        )

    def top_combinations(self, limit: int = DEFAULT_TOP_N) -> DataFrame:
        """Return the top multi-product itemsets by basket count."""
        return rank_combinations(self._itemsets, limit).select(
            "rank", *_ITEMSET_COLUMNS
        )

    def network_edges(self, limit: int = browsing.MAX_PLOTTED_RULES) -> DataFrame:
        """Return the directed edges of the network plot."""
        return browsing.select_plot_edges(self._rules, limit)

    def network_nodes(self, limit: int = browsing.MAX_PLOTTED_RULES) -> DataFrame:
        """Return the product nodes of the network plot, with their degrees."""
        return compute_node_degrees(self.network_edges(limit))

    def categories(self, catalog: DataFrame) -> DataFrame:
        """Return the data for the category-to-category heatmap."""
        return category_links(self._rules, catalog)

    def cross_sells(self, limit: int = DEFAULT_TOP_N) -> DataFrame:
        """Return the labels and values for the cross-sell bar chart."""
        return browsing.build_cross_sell_bars(self._rules, limit)

    def products(self) -> DataFrame:
        """Return the options for the product search."""
        return browsing.list_search_options(self._itemsets, self._rules).orderBy(
            "position"
        )

    def search(self, product: str, limit: int = browsing.MAX_PAIRINGS) -> DataFrame:
        """Return the recommended pairings for a product."""
        return browsing.search_product(self._rules, product, limit).select(
            "rank", *RULE_COLUMNS, "caption"
        )

    def insights(self, types: Sequence[str] | None = None) -> DataFrame:
        """Return the published insights, optionally filtered by type."""
        return filter_insights_by_type(self._folder.read(results.INSIGHT_REPORT), types)

    def scaling(self) -> DataFrame:
        """Return the scaling benchmark's counts and timings in ascending order of size."""
        return read_scaling_report(self._folder.spark, self._folder.path).orderBy(
            "position"
        )

    def summary(self) -> DataFrame:
        """Return the run summary with one row per field."""
        return read_summary_fields(self._folder.spark, self._folder.path)

    @cached_property
    def _model(self) -> tuple[DataFrame, DataFrame]:
        return self._folder.load_model(allow_empty=True)

    @property
    def _itemsets(self) -> DataFrame:
        return self._model[0]

    @property
    def _rules(self) -> DataFrame:
        return self._model[1]
