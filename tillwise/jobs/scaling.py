"""Benchmark cleaning and mining on increasingly large subsets to measure how pattern counts and runtime scale."""

import time
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.errors import SettingError
from tillwise.functions.validity import passes
from tillwise.operators.cleaning import prepare
from tillwise.operators.frames import with_row_number
from tillwise.operators.mining import mine
from tillwise.scratch import materialize_with_count
from tillwise.sources.results import SCALING_REPORT, SCHEMAS, ResultsFolder
from tillwise.sources.tables import inline_table
from tillwise.thresholds import SLICE_THRESHOLDS, Thresholds, min_count_for_fraction

DEFAULT_PERCENTS = (2, 10, 20, 100)


def run_scaling_benchmark(
    lines: DataFrame,
    results_dir: str,
    percents: Sequence[float] = DEFAULT_PERCENTS,
    thresholds: Thresholds = SLICE_THRESHOLDS,
    transaction_counts: Sequence[int] | None = None,
) -> DataFrame:
    """Benchmark each subset size independently, then write and return one row of counts and timings per size.

    Each subset contains all lines, valid or not, of the transactions with the lowest ids. The returned rows have
    ``share_percent`` followed by the report columns. Timings are in seconds.

    Args:
        percents: subset sizes as percentages of all transactions, rounded up to whole transactions.
        transaction_counts: subset sizes as numbers of transactions. Overrides ``percents``.
    """
    if not all(0 < percent <= 100 for percent in percents) or not all(
        size > 0 for size in transaction_counts or ()
    ):
        raise SettingError("sizes must be above 0, and percents at most 100")
    lines = lines.filter(passes("transaction_id"))
    ids, total = materialize_with_count(lines.select("transaction_id").distinct())
    if transaction_counts:
        sizes = [
            (min(100.0, 100 * size / max(total, 1)), min(size, total))
            for size in transaction_counts
        ]
    else:
        sizes = [
            (percent, min_count_for_fraction(total, Fraction(str(percent)) / 100))
            for percent in percents
        ]
    ranked_ids = with_row_number(ids, ["transaction_id"], "position")
    cutoffs = ranked_ids.filter(col("position").isin([size for _, size in sizes]))
    max_id_by_size = dict(cutoffs.select("position", "transaction_id").collect())

    rows = [
        (
            percent,
            size,
            *_time_analysis(
                lines.filter(col("transaction_id") <= max_id_by_size.get(size)),
                thresholds,
            ),
        )
        for percent, size in sizes
    ]
    ResultsFolder(lines.sparkSession, results_dir).write_rows(
        SCALING_REPORT, [row[1:] for row in rows]
    )
    return inline_table(
        lines.sparkSession, f"share_percent double, {SCHEMAS[SCALING_REPORT]}", rows
    )


def _time_analysis(lines: DataFrame, thresholds: Thresholds) -> tuple:
    started_at = time.perf_counter()
    prepared = prepare(lines, allow_empty=True)
    cleaned_at = time.perf_counter()
    patterns = mine(prepared.baskets, thresholds, num_baskets=prepared.num_baskets)
    pattern_counts = patterns.itemsets.count(), patterns.rules.count()
    finished_at = time.perf_counter()
    return (
        prepared.statistics["raw_row_count"],
        prepared.num_baskets,
        prepared.statistics["num_unique_products"],
        *(
            round(seconds, 3)
            for seconds in (
                cleaned_at - started_at,
                finished_at - cleaned_at,
                finished_at - started_at,
            )
        ),
        *pattern_counts,
        round(prepared.num_baskets / (finished_at - started_at), 2),
    )
