"""Incrementally maintain baskets and their frequent itemsets as new lines arrive.

The store tracks exact counts for frequent and near-frequent itemsets, plus an upper bound on all other counts
(the pre-large itemsets of Hong et al., 2001). A refresh updates the tracked counts using only the changed baskets,
and raises the bound by the maximum possible increase of an untracked itemset. Only itemsets that may have become
frequent are counted over all baskets (as in FUP, Cheung et al., 1996). All baskets are re-mined once there is no
headroom left between the bound and the minimum support count.

Any search below the minimum support count may abort, which is necessary when duplicates of one long basket would
make all its subsets qualify. This also triggers a full re-mine, so a refresh terminates whenever a full recount would.

An interrupted refresh is safe to retry: the tables stay readable and reach the same final state.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    size,
    sort_array,
    when,
)

from tillwise.errors import MissingResultsError
from tillwise.functions.sets import set_size
from tillwise.operators.baskets import (
    labels_to_items,
    aggregate_baskets,
    collect_labels,
    deduplicate_labels,
    to_signed_deltas,
)
from tillwise.operators.containment import count_sets
from tillwise.operators.frames import union_by_name
from tillwise.operators.itemsets import (
    chunked_itemsets,
    partitioned_itemsets,
    with_support,
)
from tillwise.scratch import (
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
    spool,
)
from tillwise.sources.batch_tables import AppendTable, UpsertTable
from tillwise.sources.tables import inline_table
from tillwise.thresholds import (
    DEFAULT_THRESHOLDS,
    SLICE_THRESHOLDS,
    Thresholds,
    min_count_for_fraction,
)

# Track itemsets that reach this fraction of the minimum support count.
TRACKING_THRESHOLD_RATIO = 0.75

# A refresh does not search for count increases below this fraction of the remaining headroom.
UNTRACKED_SLACK_RATIO = 0.25

_BASKETS_SCHEMA = "transaction_id string, items array<string>, labels array<struct<product_id: string, product_name: string>>"

# ``untracked_freq`` is set only on the empty itemset's row, whose ``freq`` is the total basket count.
_TRACKED_SCHEMA = "items array<string>, freq bigint, untracked_freq bigint"


class BasketTable(UpsertTable):
    """Basket table that stores the name chosen for each product id, so a late-arriving line can still replace it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _BASKETS_SCHEMA, key=["transaction_id"])

    def load(self, batch_id: int, lines: DataFrame) -> None:
        """Overwrite the table with the baskets built from ``lines``."""
        self.replace(batch_id, _build_labelled_baskets(lines))

    def merge(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Merge ``lines`` into the snapshot preceding this batch and upsert the changed baskets.

        Returns:
            ``items`` and ``old_items`` of the changed baskets. ``old_items`` is empty for new baskets.
        """
        incoming, id_range = materialize_with_metrics(
            _build_labelled_baskets(lines).drop("items"),
            spool,
            first=F.min("transaction_id"),
            last=F.max("transaction_id"),
        )
        # The id range filter enables Parquet data skipping; the semi-join avoids shuffling the full table.
        existing = (
            self.read(
                before=batch_id,
                matching=prepare_lookup_table(incoming.select("transaction_id")),
            )
            .filter(col("transaction_id").between(id_range["first"], id_range["last"]))
            .toDF("transaction_id", "old_items", "old_labels")
        )
        merged = spool(
            incoming.join(existing, "transaction_id", "left")
            .withColumns(
                {name: coalesce(name, array()) for name in ("old_items", "old_labels")}
            )
            .withColumn("labels", concat("labels", "old_labels"))
            .withColumn("labels", deduplicate_labels(col("labels")))
            .withColumn("items", labels_to_items(col("labels")))
            .withColumn("is_changed", sort_array("labels") != sort_array("old_labels"))
            .drop("old_labels")
        )
        self.commit(batch_id, merged.filter("is_changed"))
        return merged.filter("is_changed").select("items", "old_items")


class ItemsetStore:
    """Stores baskets and their frequent itemsets under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        self.baskets = BasketTable(spark, f"{path}/baskets")
        self._tracked = AppendTable(spark, f"{path}/itemsets", _TRACKED_SCHEMA)
        self._path = path
        self._thresholds = thresholds

    def load(self, lines: DataFrame) -> None:
        """Run a full load from ``lines``, overwriting the stored baskets and itemsets."""
        batch_id = self._tracked.next_batch()
        self.baskets.load(batch_id, lines)
        baskets = self.baskets.read(before=batch_id + 1)
        num_baskets = baskets.count()
        self._save(batch_id, num_baskets, *self._mine(baskets, num_baskets))

    def itemsets(self) -> DataFrame:
        """Return the current frequent itemsets with their support."""
        tracked, num_baskets, _ = self._read()
        return with_support(
            tracked.filter(col("freq") >= self._thresholds.min_count(num_baskets)),
            lit(num_baskets),
        )

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Merge new and late-arriving lines into the baskets and update the itemsets.

        Itemsets are committed last and determine the batch id, so a retry overwrites the interrupted batch.

        Returns:
            Itemsets frequent before or after the refresh: ``items``, ``num_items``, ``old_freq``, ``new_freq``, and
            ``status`` (entered, left or stayed).

        Raises:
            MissingResultsError: if there has been no initial load.
        """
        tracked, old_num_baskets, untracked_freq = self._read()
        batch_id = self._tracked.next_batch()
        changed = self.baskets.merge(batch_id, lines)
        num_changed, num_added = changed.agg(
            count("*"), count_if(size("old_items") == 0)
        ).first()
        baskets = self.baskets.read(before=batch_id + 1)
        num_baskets = old_num_baskets + num_added

        headroom = self._thresholds.min_count(num_baskets) - 1 - untracked_freq
        batch_min_count = replace(
            SLICE_THRESHOLDS, min_support=self._thresholds.min_support
        ).min_count(num_changed)
        min_increase = max(
            batch_min_count, min_count_for_fraction(headroom, UNTRACKED_SLACK_RATIO)
        )
        if num_changed <= headroom:
            recounted = tracked.limit(0)
            untracked_freq = untracked_freq + num_changed
        elif (
            min_increase - 1 > headroom
            or (
                candidates := chunked_itemsets(changed, num_changed, min_increase, None)
            )
            is None
        ):
            recounted, untracked_freq = self._mine(
                spool(baskets.select("items")), num_baskets
            )
        else:
            needs_recount = col("freq") > headroom
            candidates = candidates.join(tracked, "items", "anti")
            candidates, metrics = materialize_with_metrics(
                candidates, harmless=F.max(when(~needs_recount, col("freq")))
            )
            recounted = count_sets(baskets, candidates.filter(needs_recount))
            untracked_freq += metrics["harmless"] or min_increase - 1

        counts = _reconcile_counts(tracked, recounted, changed)
        self._save(
            batch_id,
            num_baskets,
            counts.select("items", col("new_freq").alias("freq")),
            untracked_freq,
        )
        was_frequent = col("old_freq") >= self._thresholds.min_count(old_num_baskets)
        is_frequent = col("new_freq") >= self._thresholds.min_count(num_baskets)
        status = (
            when(~was_frequent, "entered")
            .when(~is_frequent, "left")
            .otherwise("stayed")
        )
        return counts.filter(was_frequent | is_frequent).withColumn("status", status)

    def _mine(self, baskets: DataFrame, num_baskets: int) -> tuple[DataFrame, int]:
        """Return the itemsets to track and an upper bound on the count of any untracked itemset."""
        min_count = self._thresholds.min_count(num_baskets)
        min_tracked_count = min_count_for_fraction(min_count, TRACKING_THRESHOLD_RATIO)
        itemsets = chunked_itemsets(baskets, num_baskets, min_tracked_count, None)
        if itemsets is None:
            itemsets = partitioned_itemsets(baskets, num_baskets, min_count)
            min_tracked_count = min_count
        return itemsets.select("items", "freq"), min_tracked_count - 1

    def _save(
        self, batch_id: int, num_baskets: int, counts: DataFrame, untracked_freq: int
    ) -> None:
        empty_set = inline_table(
            counts.sparkSession, _TRACKED_SCHEMA, [([], num_baskets, untracked_freq)]
        )
        self._tracked.replace(
            batch_id,
            union_by_name([counts.filter(col("freq") > untracked_freq), empty_set]),
        )

    def _read(self) -> tuple[DataFrame, int, int]:
        snapshot = self._tracked.read()
        is_empty_set = size("items") == 0
        totals = snapshot.filter(is_empty_set).first()
        if totals is None:
            raise MissingResultsError(
                f"there are no saved itemsets in {self._path}; load a dataset first"
            )
        return (
            snapshot.filter(~is_empty_set).select("items", "freq"),
            totals.freq,
            totals.untracked_freq,
        )


def _build_labelled_baskets(lines: DataFrame) -> DataFrame:
    return aggregate_baskets(lines, labels=collect_labels()).withColumn(
        "labels", deduplicate_labels(col("labels"))
    )


def _reconcile_counts(
    old_counts: DataFrame, new_counts: DataFrame, changed_baskets: DataFrame
) -> DataFrame:
    """Full outer join the old and new counts, deriving any missing count from the changed baskets only."""
    joined = materialize(
        old_counts.toDF("items", "old_freq").join(
            new_counts.toDF("items", "new_freq"), "items", "full"
        )
    )
    counts_by_sign = count_sets(to_signed_deltas(changed_baskets), joined, by="sign")
    deltas = counts_by_sign.groupBy("items").agg(
        F.sum(col("sign") * col("freq")).alias("gain")
    )
    delta = coalesce("gain", lit(0))
    return materialize(
        joined.join(deltas, "items", "left").select(
            "items",
            set_size("items").alias("num_items"),
            coalesce("old_freq", col("new_freq") - delta).alias("old_freq"),
            coalesce("new_freq", col("old_freq") + delta).alias("new_freq"),
        )
    )
