"""Market-basket analysis pipeline, run end to end or as separate steps that share a results folder."""

import logging
import time
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct

from tillwise.operators.cleaning import PreparedBaskets, prepare
from tillwise.operators.frames import combine_single_rows
from tillwise.operators.insights import insight_table, count_insights_by_type
from tillwise.operators.mining import DEFAULT_ALGORITHM, Patterns, mine
from tillwise.operators.quality import rule_quality
from tillwise.operators.rules import derive_rules
from tillwise.sources import files, results
from tillwise.sources.purchases import build_product_catalog, read_purchases
from tillwise.sources.results import ResultsFolder
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds

logger = logging.getLogger(__name__)

_EVALUATION_NOTES = (
    "These measures describe the baskets that were mined. "
    "To see whether the rules hold on later purchases, run the query rule_holdout_validation."
)


def prepare_dataset(
    spark: SparkSession, dataset_path: str, multiline: bool = False
) -> PreparedBaskets:
    """Validate and clean a dataset, build its baskets, and log the cleaning statistics.

    Raises:
        InputError: if the dataset is missing or empty, lacks required columns or has no valid lines.
    """
    prepared = prepare(read_purchases(spark, dataset_path, multiline))
    logger.info("Cleaned %s: %s", dataset_path, _format_key_values(prepared.statistics))
    return prepared


def mine_and_save(
    prepared: PreparedBaskets,
    folder: ResultsFolder,
    thresholds: Thresholds,
    algorithm: str = DEFAULT_ALGORITHM,
) -> Patterns:
    """Mine prepared baskets and save the model, its CSV reports, the cleaning statistics and the summary."""
    patterns = mine(prepared.baskets, thresholds, algorithm, prepared.num_baskets)
    itemsets_df, rules_df = folder.save_model(patterns.itemsets, patterns.rules)
    folder.save_reports(itemsets_df, rules_df)
    folder.write_rows(results.CLEANING_STATISTICS, [list(prepared.statistics.values())])
    patterns = replace(patterns, itemsets=itemsets_df, rules=rules_df)
    folder.write(results.SUMMARY, _build_summary(prepared, patterns))
    return patterns


def mine_dataset(
    spark: SparkSession,
    dataset_path: str,
    results_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    algorithm: str = DEFAULT_ALGORITHM,
    multiline: bool = False,
) -> Patterns:
    """Clean and mine a dataset, and save all itemsets and rules in ``results_dir``."""
    prepared = prepare_dataset(spark, dataset_path, multiline)
    return mine_and_save(
        prepared, ResultsFolder(spark, results_dir), thresholds, algorithm
    )


def rederive_rules(
    spark: SparkSession, results_dir: str, min_confidence: float
) -> DataFrame:
    """Derive rules at a new confidence threshold, using only the saved itemsets.

    Raises:
        MissingResultsError: if the itemsets are missing or incomplete.
    """
    thresholds = Thresholds(min_confidence=min_confidence)
    return derive_rules(
        ResultsFolder(spark, results_dir).read(results.ITEMSETS),
        thresholds.min_confidence,
    )


def publish_insights(
    spark: SparkSession, results_dir: str, catalog_df: DataFrame
) -> DataFrame:
    """Write the insight table from saved itemsets and rules, log the count per insight type, and return the table.

    Raises:
        MissingResultsError: if itemsets or rules are missing, incomplete or empty.
    """
    folder = ResultsFolder(spark, results_dir)
    folder.write(
        results.INSIGHT_REPORT, insight_table(*folder.load_model(), catalog_df)
    )
    insights_df = folder.read(results.INSIGHT_REPORT)
    logger.info(
        "Insights per type: %s",
        _format_key_values(dict(count_insights_by_type(insights_df).collect())),
    )
    return insights_df


def run_analysis(
    spark: SparkSession,
    dataset_path: str,
    results_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    catalog_df: DataFrame | None = None,
    algorithm: str = DEFAULT_ALGORITHM,
    multiline: bool = False,
) -> DataFrame:
    """Run the full pipeline and save the itemsets, rules, insights, summary and run log, overwriting previous results.

    Args:
        catalog_df: product catalog with ``product_name`` and ``category``. Defaults to the purchase lines' categories.

    Returns:
        The saved summary: one row with nested parameters, dataset, results and rule quality.
    """
    folder = ResultsFolder(spark, results_dir)
    run_log = _RunLog()
    run_log.add(
        f"Analysing {dataset_path} at min_support {thresholds.min_support}, min_confidence {thresholds.min_confidence}"
    )
    lines_df = read_purchases(spark, dataset_path, multiline)
    prepared = prepare(lines_df)
    run_log.add(f"Cleaned: {_format_key_values(prepared.statistics)}")

    patterns = mine_and_save(prepared, folder, thresholds, algorithm)
    summary = folder.read(results.SUMMARY).first()
    run_log.add(f"Mined: {_format_key_values(summary.results.asDict())}")
    if not summary.results.num_frequent_itemsets:
        run_log.add("No product is frequent; try a lower min_support", logging.WARNING)

    if summary.results.num_association_rules:
        categories_df = (
            build_product_catalog(lines_df) if catalog_df is None else catalog_df
        )
        folder.write(
            results.INSIGHT_REPORT,
            insight_table(patterns.itemsets, patterns.rules, categories_df),
        )
        run_log.add(f"Wrote the insights to {folder.location(results.INSIGHT_REPORT)}")
    else:
        run_log.add("There are no rules, and so no insights", logging.WARNING)
        if files.exists(spark, folder.location(results.INSIGHT_REPORT)):
            folder.write_rows(results.INSIGHT_REPORT, [])

    run_log.add(f"Finished; the results are in {results_dir}")
    folder.write_rows(results.RUN_LOG, [(line,) for line in run_log.lines])
    return folder.read(results.SUMMARY)


class _RunLog:
    """Logs messages immediately and buffers them with the elapsed seconds for the saved run log."""

    def __init__(self) -> None:
        self._started = time.perf_counter()
        self.lines: list[str] = []

    def add(self, message: str, level: int = logging.INFO) -> None:
        logger.log(level, "%s", message)
        self.lines.append(
            f"{time.perf_counter() - self._started:8.2f}s {logging.getLevelName(level)} {message}"
        )


def _build_summary(prepared: PreparedBaskets, patterns: Patterns) -> DataFrame:
    def to_literal_struct(**values: float) -> Column:
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    quality_df = rule_quality(patterns.rules)
    thresholds = patterns.thresholds
    fit_time = lit(round(patterns.fit_seconds, 3)).alias(results.FIT_TIME)
    return combine_single_rows(
        patterns.itemsets.agg(count("*").alias("num_frequent_itemsets")), quality_df
    ).select(
        lit(patterns.algorithm).alias("algorithm"),
        to_literal_struct(
            minSupport=thresholds.min_support, minConfidence=thresholds.min_confidence
        ).alias("parameters"),
        to_literal_struct(**prepared.statistics).alias("dataset"),
        struct("num_frequent_itemsets", "num_association_rules", fit_time).alias(
            "results"
        ),
        struct(*quality_df.drop("num_association_rules").columns).alias("rule_quality"),
        lit(_EVALUATION_NOTES).alias("evaluation_notes"),
    )


def _format_key_values(values: dict) -> str:
    return ", ".join(f"{name} {value}" for name, value in values.items())
