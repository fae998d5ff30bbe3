"""Sequential purchase patterns. Lines are either pre-aggregated before grouping by customer or never grouped by it."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
)

from tillwise.errors import SettingError
from tillwise.functions import utc
from tillwise.functions.measures import rule_measures
from tillwise.functions.sets import set_size
from tillwise.functions.validity import is_valid_line
from tillwise.kernels.sequences import PurchaseHistories
from tillwise.operators.baskets import aggregate_baskets, product_counts
from tillwise.operators.codes import encode
from tillwise.operators.frames import with_row_number, scan_with_blocks, union_by_name
from tillwise.operators.pairs import count_cross_pairs
from tillwise.scratch import (
    materialize_with_count,
    prepare_lookup_table,
    materialize_with_metrics,
    spool,
)
from tillwise.thresholds import Thresholds

# Maximum number of counters per task, for both the customer-by-product matrix and the candidate sequences.
MAX_CELLS = 4_000_000


def mine_frequent_sequences(
    lines: DataFrame, min_support: float = 0.05, max_steps: int = 3
) -> DataFrame:
    """Mine frequent sequences of two to ``max_steps`` products that customers bought on strictly increasing UTC days.

    As in PrefixSpan, each pass extends frequent sequences by one step from their earliest match. A candidate is
    counted only if the subsequences without its first step and without its second-to-last step are both frequent.
    Each customer's history is one row containing only the distinct purchase days of frequent products. Its size is
    therefore bounded by frequent products times calendar days, even for a hot key such as a walk-in account.

    Returns:
        A DataFrame with columns ``steps`` (product names in order), ``num_steps``, ``customers`` and ``support``.
    """
    thresholds = Thresholds(min_support)
    if max_steps < 2:
        raise SettingError(f"max_steps is {max_steps}, but must be at least 2")
    lines = lines.filter(
        is_valid_line() & isnotnull("customer_id") & isnotnull("timestamp")
    )
    day = unix_date(utc.day("timestamp"))
    purchase_days = spool(
        lines.groupBy("customer_id", "product_name").agg(collect_set(day).alias("days"))
    )
    num_customers = purchase_days.select("customer_id").distinct().count()
    min_count = thresholds.min_count(num_customers)

    products, num_products = materialize_with_count(
        purchase_days.groupBy("product_name").count().filter(col("count") >= min_count)
    )
    products = prepare_lookup_table(
        with_row_number(products.drop("count"), ["product_name"], "product", start=0)
    )
    purchases = purchase_days.join(products, "product_name").select(
        "customer_id", "product", explode("days").alias("day")
    )
    histories = purchases.groupBy("customer_id").agg(
        collect_list(struct("product", "day")).alias("history")
    )
    histories = spool(histories.select("history"))

    all_product_ids = sequence(lit(0), lit(num_products - 1)).cast("array<long>")
    candidates = products.select(
        array("product").alias("numbers"), all_product_ids.alias("options")
    )
    levels = []
    while len(levels) < max_steps - 1:
        levels.append(
            _count_frequent_extensions(histories, candidates, num_products, min_count)
        )
        candidates = _generate_candidates(levels[-1])
    steps = union_by_name(levels).select(
        "numbers", "customers", posexplode("numbers").alias("step", "product")
    )
    names = sort_array(collect_list(struct("step", "product_name")))[
        "product_name"
    ].alias("steps")
    return (
        steps.join(products, "product")
        .groupBy("numbers", "customers")
        .agg(names)
        .select(
            "steps",
            set_size("steps").alias("num_steps"),
            "customers",
            (col("customers") / num_customers).alias("support"),
        )
    )


def count_basket_transitions(lines: DataFrame, min_transitions: int = 5) -> DataFrame:
    """Count product transitions, including self-transitions, between each customer's consecutive baskets.

    Consecutive baskets are joined on row numbers from a single range-partitioned sort. Unlike a window partitioned
    by customer, this avoids skew by spreading a hot key, such as a walk-in account, across tasks.
    """
    baskets = aggregate_baskets(
        lines, customer_id=F.min("customer_id"), sold_at=F.min("timestamp")
    ).dropna()
    encoded = encode(baskets).without_rare(min_transitions)
    ordered = with_row_number(
        encoded.baskets,
        ["customer_id", "sold_at", "transaction_id"],
        "position",
        store=spool,
    )
    previous = ordered.select(
        "customer_id",
        (col("position") + 1).alias("position"),
        col("items").alias("left"),
    )
    current = ordered.select("customer_id", "position", col("items").alias("right"))
    transitions = previous.join(current.hint("merge"), ["position", "customer_id"])
    transitions, num_transitions = materialize_with_count(
        transitions.select("left", "right"), spool
    )

    pairs = count_cross_pairs(transitions).filter(col("freq") >= min_transitions)
    for side, suffix in (("left", "a"), ("right", "b")):
        counts = product_counts(
            transitions.select(col(side).alias("items")), min_transitions
        )
        pairs = pairs.join(
            prepare_lookup_table(counts.toDF(f"product_{suffix}", f"steps_{suffix}")),
            f"product_{suffix}",
        )
    measures = rule_measures("freq", "steps_a", "steps_b", lit(num_transitions))
    return encoded.decode(pairs).select(
        col("product_a").alias("from_product"),
        col("product_b").alias("to_product"),
        col("freq").alias("transitions"),
        measures["confidence"].alias("confidence"),
        measures["lift"].alias("lift"),
    )


def _generate_candidates(frequent: DataFrame) -> DataFrame:
    """Return each sequence of product IDs (``numbers``) with its candidate extensions (``options``)."""
    size = F.size("numbers")
    prefix = F.slice("numbers", 1, size - 1)
    suffix = F.slice("numbers", 2, size)
    extensions = frequent.groupBy(prefix).agg(collect_list(element_at("numbers", -1)))
    seqs = frequent.select("numbers", prefix.alias("head"), suffix.alias("tail"))
    seqs = seqs.join(extensions.toDF("head", "after_head"), "head").join(
        extensions.toDF("tail", "after_tail"), "tail"
    )
    return seqs.select(
        "numbers", array_intersect("after_head", "after_tail").alias("options")
    )


def _count_frequent_extensions(
    histories: DataFrame, candidates: DataFrame, num_products: int, min_count: int
) -> DataFrame:
    """Return ``numbers`` and ``customers`` for frequent candidates. Each scan counts about ``MAX_CELLS`` candidates."""
    customers_per_chunk = max(1, MAX_CELLS // max(1, num_products))

    def count_block(
        batches: Iterator[pa.RecordBatch], block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        block_candidates = list(
            zip(block["numbers"].to_pylist(), block["options"].to_numpy(), strict=True)
        )
        extensions = block["options"].combine_chunks()
        totals = np.zeros(len(extensions.values), np.int64)
        for batch in batches if block_candidates else ():
            for start in range(0, len(batch), customers_per_chunk):
                chunk = PurchaseHistories(
                    batch["history"].slice(start, customers_per_chunk), num_products
                )
                totals += np.concatenate(
                    [chunk.continuations(*candidate) for candidate in block_candidates]
                )
        nonzero_idx = np.flatnonzero(totals)
        prefixes = block["numbers"].take(
            extensions.value_parent_indices().take(nonzero_idx)
        )
        counts = {
            "numbers": prefixes,
            "product": extensions.values.take(nonzero_idx),
            "customers": totals[nonzero_idx],
        }
        yield from pa.table(counts).to_batches()

    def merge_counts(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(array_append("numbers", col("product"))).agg(
            F.sum("customers")
        )
        return spool(
            totals.toDF("numbers", "customers").filter(col("customers") >= min_count)
        )

    candidates, metrics = materialize_with_metrics(
        candidates, cells=coalesce(F.sum(F.size("options")), lit(0))
    )
    schema = "numbers array<bigint>, product bigint, customers bigint"
    return scan_with_blocks(
        histories,
        candidates,
        "numbers",
        metrics["cells"] / MAX_CELLS,
        count_block,
        schema,
        merge_counts,
    )
