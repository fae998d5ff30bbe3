"""Convert a stream of lines into a change stream with each set's or basket's state before and after a micro-batch.

Both versions come from Spark's state store, so the cost of a micro-batch depends on its size, not on how long the
stream has run. The streams must be written in ``update`` output mode.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    current_timestamp,
    struct,
)

from tillwise.functions.validity import is_valid_line
from tillwise.operators.baskets import labels_to_items


def accumulate_sets_by_key(
    stream: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """For each key that gains new values in a micro-batch, emit its current (``now``) and previous (``before``) set.

    Rows are first deduplicated on both the key and value columns. This spreads a hot key's rows across all
    tasks, and its state grows only with its number of distinct values.
    """
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_time = current_timestamp()
    previous_entries = F.filter("entries", lambda entry: entry.batch_time != batch_time)
    return (
        stream.select(*key_columns, *value_columns)
        .dropDuplicates()
        .withColumn("batch_time", batch_time)
        .groupBy(*key_columns)
        .agg(
            collect_list(
                struct(struct(*value_columns).alias("value"), "batch_time")
            ).alias("entries")
        )
        .select(
            *key_columns,
            col("entries.value").alias("now"),
            previous_entries["value"].alias("before"),
        )
    )


def basket_changes(lines: DataFrame, *min_value_columns: str) -> DataFrame:
    """Return ``items`` and ``old_items`` for each basket a micro-batch updates. New baskets have empty ``old_items``.

    Args:
        min_value_columns: low-cardinality columns, such as a week. Each is returned as its minimum within the
            basket, with the previous minimum in ``old_<name>``.
    """
    labels = accumulate_sets_by_key(
        lines.filter(is_valid_line()),
        ["transaction_id"],
        ["product_id", "product_name", *min_value_columns],
    )
    columns = []
    for prefix, version in (("", col("now")), ("old_", col("before"))):
        columns.append(labels_to_items(version).alias(f"{prefix}items"))
        columns += [
            array_min(version[name]).alias(f"{prefix}{name}")
            for name in min_value_columns
        ]
    return labels.select(*columns)
