"""Queries that replay a stored table through a streaming job in micro-batches and return its final result.

Rerunning a query with the same ``output_dir`` resumes it from where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.inputs import load_lines, mine_and_save_rules, shown
from tillwise.scratch import new_scratch_path
from tillwise.sources.results import RULES, ResultsFolder
from tillwise.sources.tables import SCHEMAS, table_path
from tillwise.streaming.carts import HeavyHitterPairTracker, OfferService
from tillwise.streaming.conversions import OfferConversionTracker
from tillwise.streaming.deliveries import ExportLoader
from tillwise.streaming.job import StreamJob
from tillwise.streaming.lines import BasketUpserter, LineCleaner, QualityMonitor
from tillwise.streaming.patterns import PairCounter, RuleMonitor, SlidingSupport
from tillwise.streaming.trips import TripBuilder


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate incoming purchase lines, and quarantine the invalid ones."""
    return _replay_table(
        LineCleaner(spark, _folder(spark, output_dir)), data_dir, "line_feed"
    ).drop("arrived_at")


def stream_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert baskets incrementally as their lines arrive."""
    return _replay_table(
        BasketUpserter(spark, _folder(spark, output_dir)), data_dir, "line_feed"
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the feed's invalid, valid and late lines per hour."""
    return _replay_table(
        QualityMonitor(spark, _folder(spark, output_dir)), data_dir, "line_feed"
    )


def stream_product_support(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track frequent products in the feed over sliding seven-day windows."""
    return _replay_table(
        SlidingSupport(spark, _folder(spark, output_dir)), data_dir, "line_feed"
    )


def stream_pair_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update product pair counts incrementally, regardless of the delay between a transaction's lines."""
    return _replay_table(
        PairCounter(spark, _folder(spark, output_dir)), data_dir, "line_feed"
    )


def stream_rule_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the mined rules on the feed and flag weeks in which a rule falls below its confidence threshold."""
    folder = _folder(spark, output_dir)
    return shown(
        _replay_table(
            RuleMonitor(spark, folder, _load_or_mine_rules(spark, data_dir, folder)),
            data_dir,
            "line_feed",
        )
    )


def stream_shopping_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's transactions into shopping trips, allowing gaps of up to 30 minutes."""
    return _replay_table(
        TripBuilder(spark, _folder(spark, output_dir)), data_dir, "line_feed"
    )


def stream_checkout_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the top-ranked offer for each incoming cart using the mined rules."""
    folder = _folder(spark, output_dir)
    return _replay_table(
        OfferService(spark, folder, _load_or_mine_rules(spark, data_dir, folder)),
        data_dir,
        "checkout_carts",
    )


def stream_offer_conversions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track whether each cart's offer converted within a week and whether the product was new to the customer."""
    folder = _folder(spark, output_dir)
    job = OfferConversionTracker(
        spark,
        folder,
        _load_or_mine_rules(spark, data_dir, folder),
        load_lines(spark, data_dir),
    )
    (carts, _), (lines, partitions) = (
        job.replayed(
            table_path(data_dir, table), SCHEMAS[table], landing=f"landing/{table}"
        )
        for table in ("checkout_carts", "line_feed")
    )
    return job.catch_up(job.events(carts, lines), partitions)


def approx_heavy_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the most frequent pairs (heavy hitters) in the cart stream using at most 10,000 counters."""
    return _replay_table(
        HeavyHitterPairTracker(spark, _folder(spark, output_dir)),
        data_dir,
        "checkout_carts",
    )


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each export once, skip duplicate and invalid files, and summarize the results per file name."""
    return _replay_table(
        ExportLoader(spark, _folder(spark, output_dir)), data_dir, "export_files"
    )


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")


def _replay_table(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    return job.replay(table_path(data_dir, table), SCHEMAS[table])


def _load_or_mine_rules(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Load the saved rules, or mine and save them on the first run, so a resumed stream uses the same rules."""
    results = ResultsFolder(spark, folder)
    return (
        results.read(RULES)
        if results.has(RULES)
        else mine_and_save_rules(spark, data_dir, folder)
    )
