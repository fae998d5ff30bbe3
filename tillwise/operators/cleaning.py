"""Drop invalid and duplicate purchase lines, and report row counts for each cleaning step."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from tillwise.errors import InputError
from tillwise.functions.validity import LINE_CHECKS, is_valid_line, rejection_reason
from tillwise.operators.baskets import labels_to_items, collect_labels
from tillwise.operators.frames import repartition_for_grouping, top_n
from tillwise.scratch import spool

LINE_KEY = ("transaction_id", "product_id")


@dataclass(frozen=True)
class PreparedBaskets:
    """Materialized baskets and their cleaning funnel statistics."""

    baskets: DataFrame
    statistics: dict[str, int]

    @property
    def num_baskets(self) -> int:
        """The number of transactions with a valid line."""
        return self.statistics["num_transactions"]


def deduplicated_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by transaction and product id, keeping the product name that sorts first.

    The remaining columns break ties, so the result is deterministic.
    """
    tiebreak_cols = [
        name for name in lines.columns if name not in (*LINE_KEY, "product_name")
    ]
    return deduplicate_valid_lines(lines, ["product_name", *tiebreak_cols])


def deduplicate_valid_lines(
    lines: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first valid line by ``order_by`` per transaction and product id, co-located by transaction."""

    def keep_first_per_key(df: DataFrame) -> DataFrame:
        return top_n(df, 1, order_by, by=LINE_KEY).drop("rank")

    return keep_first_per_key(
        repartition_for_grouping(
            lines.filter(is_valid_line()), "transaction_id", keep_first_per_key
        )
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with the column of the first failed check as ``reason``."""
    return lines.filter(~is_valid_line()).withColumn("reason", rejection_reason())


def compute_funnel(lines: DataFrame) -> DataFrame:
    """Return one row of line counts after each check and deduplication, plus transaction and product counts."""
    return _sum_funnel_counts(_aggregate_transactions(lines))


def prepare(lines: DataFrame, allow_empty: bool = False) -> PreparedBaskets:
    """Build the baskets and the cleaning funnel from one scan and one shuffle of the lines.

    Raises:
        InputError: if no line is valid, unless ``allow_empty`` is set.
    """
    aggregates = spool(_aggregate_transactions(lines))
    statistics = _sum_funnel_counts(aggregates).first().asDict()
    if not (statistics["num_transactions"] or allow_empty):
        raise InputError(
            f"none of the {statistics['raw_row_count']} lines is valid: each needs a transaction_id, "
            "a product_name, and a quantity and price above 0"
        )
    return PreparedBaskets(
        aggregates.filter(isnull("reason")).select("transaction_id", "items"),
        statistics,
    )


def _aggregate_transactions(lines: DataFrame) -> DataFrame:
    """Aggregate per basket or rejection reason, with counts before (``lines``) and after (``kept``) cleaning."""
    is_valid = isnull("reason")
    labels = col("labels")
    return (
        lines.withColumn("reason", rejection_reason())
        .groupBy(
            when(is_valid, col("transaction_id")).alias("transaction_id"), "reason"
        )
        .agg(F.count("*").alias("lines"), collect_labels(is_valid).alias("labels"))
        .withColumns(
            {
                "items": labels_to_items(labels),
                "kept": size(array_distinct(labels["product_id"])),
            }
        )
        .drop("labels")
    )


def _sum_funnel_counts(aggregates: DataFrame) -> DataFrame:
    # Items are exploded to count distinct products; sum only each group's first row to avoid double counting.
    is_first = coalesce("position", lit(0)) == 0

    def sum_passing(count: Column, applied_checks: Sequence[str]) -> Column:
        passes_checks = isnull("reason") | ~col("reason").isin(list(applied_checks))
        return coalesce(F.sum(when(is_first & passes_checks, count)), lit(0))

    line_count = col("lines")
    clean_count = col("kept")
    checks = list(LINE_CHECKS)
    return aggregates.select(
        "reason",
        "lines",
        "kept",
        posexplode_outer("items").alias("position", "product_name"),
    ).agg(
        sum_passing(line_count, []).alias("raw_row_count"),
        *(
            sum_passing(line_count, checks[:n]).alias(f"after_{check}_validation")
            for n, check in enumerate(checks, start=1)
        ),
        sum_passing(line_count - clean_count, checks).alias("duplicates_removed"),
        sum_passing(clean_count, checks).alias("clean_row_count"),
        count_if(col("position") == 0).alias("num_transactions"),
        count_distinct("product_name").alias("num_unique_products"),
    )
