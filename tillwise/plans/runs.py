"""Queries that run file-based jobs end to end: from a dataset to saved results and downstream outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.measures import by_lift_and_confidence
from tillwise.jobs.analysis import (
    mine_dataset,
    publish_insights,
    rederive_rules,
    run_analysis,
)
from tillwise.jobs.dashboard import Dashboard, read_scaling_report, read_summary_fields
from tillwise.jobs.scaling import run_scaling_benchmark
from tillwise.jobs.shop_exports import compare_shops, mine_export_folder
from tillwise.operators.frames import repartition_small_scan, top_n
from tillwise.operators.insights import (
    FREQUENT_COMBINATION,
    STRONG_ASSOCIATION,
    filter_insights_by_type,
)
from tillwise.operators.rules import RULE_COLUMNS
from tillwise.plans.inputs import (
    load_catalog,
    load_lines,
    load_and_mine_patterns,
    format_ranked_rules,
    mine_and_save_rules,
    shown,
)
from tillwise.scratch import new_scratch_path
from tillwise.sources import exports
from tillwise.sources.csv_files import write_csv
from tillwise.sources.results import FIT_TIME, ResultsFolder
from tillwise.sources.tables import read_table, table_path
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds


def end_to_end_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Export the purchases as CSV, run the full analysis on the export, and return the summary as one flat row."""
    output_path = output_dir or new_scratch_path(spark, "analysis")
    staging_path = new_scratch_path(spark, "staging")
    dataset_path = write_csv(
        repartition_small_scan(load_lines(spark, data_dir), "transaction_id"),
        staging_path,
        "purchases",
    )
    summary = run_analysis(
        spark,
        dataset_path,
        f"{output_path}/results",
        thresholds,
        load_catalog(spark, data_dir),
        multiline=True,
    )
    flat_summary = summary.select(
        "parameters.*", "dataset.*", "results.*", "rule_quality.*"
    ).drop(FIT_TIME)
    return flat_summary.withColumnsRenamed(
        {"minSupport": "min_support", "minConfidence": "min_confidence"}
    )


def mine_and_save_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Mine and save all itemsets and rules, and return the top ten saved rules by lift."""
    output_path = output_dir or new_scratch_path(spark, "results")
    patterns = mine_dataset(
        spark, table_path(data_dir, "purchase_lines"), output_path, thresholds
    )
    return format_ranked_rules(top_n(patterns.rules, 10, by_lift_and_confidence()))


def insights_from_saved_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a mined model, then publish the five ranked insight lists from the saved files alone."""
    output_path = output_dir or new_scratch_path(spark, "results")
    mine_and_save_rules(spark, data_dir, output_path)
    return publish_insights(spark, output_path, load_catalog(spark, data_dir))


def insight_browser(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    types: Sequence[str] | None = (FREQUENT_COMBINATION, STRONG_ASSOCIATION),
) -> DataFrame:
    """Publish and reload the insight table, then filter it to ``types`` (None for all), with their row counts."""
    return filter_insights_by_type(
        insights_from_saved_results(spark, data_dir, output_dir), types
    )


def rules_from_saved_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Save the frequent itemsets, then derive rules at ``min_confidence`` without rereading the purchases."""
    results_folder = ResultsFolder(
        spark, output_dir or new_scratch_path(spark, "results")
    )
    results_folder.save_itemsets(load_and_mine_patterns(spark, data_dir).itemsets)
    return shown(
        rederive_rules(spark, results_folder.path, min_confidence), *RULE_COLUMNS
    )


def dashboard_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine and save the results, then return overview metrics from the saved reports and the raw data."""
    output_path = output_dir or new_scratch_path(spark, "results")
    dataset_path = table_path(data_dir, "purchase_lines")
    mine_dataset(spark, dataset_path, output_path)
    return Dashboard(spark, output_path).overview(dataset_path)


def summary_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine and save the results, then list every field in the saved summary file."""
    output_path = output_dir or new_scratch_path(spark, "results")
    mine_dataset(spark, table_path(data_dir, "purchase_lines"), output_path)
    return read_summary_fields(spark, output_path)


def scaling_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the patterns in 2, 10, 20 and 100 percent of the transactions. Timings appear only in the saved report."""
    report = run_scaling_benchmark(
        load_lines(spark, data_dir), output_dir or new_scratch_path(spark, "results")
    )
    counts = report.drop(
        "preprocessing_time_sec",
        "fpgrowth_time_sec",
        "total_time_sec",
        "throughput_txn_per_sec",
    )
    return counts.withColumn("share_percent", col("share_percent").cast("long"))


def scaling_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scaling benchmark, then read its counts, timings and throughput from the saved report."""
    output_path = output_dir or new_scratch_path(spark, "results")
    run_scaling_benchmark(load_lines(spark, data_dir), output_path)
    return read_scaling_report(spark, output_path)


def csv_exports_to_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the export files in a directory, and mine rules directly from the valid files."""
    output_path = output_dir or new_scratch_path(spark, "exports")
    export_files = read_table(spark, data_dir, "export_files")
    export_dir = exports.stage_exports(repartition_small_scan(export_files, "file_id"))
    return shown(
        mine_export_folder(
            spark, export_dir, f"{output_path}/results", deliveries=export_files
        ).rules,
        *RULE_COLUMNS,
    )


def shop_rule_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine each shop's exports, and evaluate its rules on the baskets of all other shops."""
    export_files = repartition_small_scan(
        read_table(spark, data_dir, "export_files"), "file_id"
    )
    return shown(
        compare_shops(export_files, output_dir or new_scratch_path(spark, "shops"))
    )
