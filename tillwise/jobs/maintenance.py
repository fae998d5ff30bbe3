"""Maintenance jobs for the clean line table and the published rules.

An interrupted job is safe to retry: the tables stay readable and reach the same final state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, equal_null, lit, struct, when

from tillwise.operators.cleaning import (
    LINE_KEY,
    deduplicated_lines,
    deduplicate_valid_lines,
)
from tillwise.operators.quality import diff_rules
from tillwise.scratch import prepare_lookup_table, materialize
from tillwise.sources.batch_tables import AppendTable, UpsertTable
from tillwise.sources.tables import SCHEMAS

_RULE_KEY_SCHEMA = "antecedent array<string>, consequent string"
_RULES_SCHEMA = f"{_RULE_KEY_SCHEMA}, support double, confidence double, lift double"
_RULE_CHANGES_SCHEMA = (
    f"period bigint, {_RULE_KEY_SCHEMA}, action string, "
    "old_confidence double, old_lift double, new_confidence double, new_lift double"
)


class CleanLineTable(UpsertTable):
    """Clean lines keyed by transaction and product id, with their source delivery and change type (``action``)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, f"{SCHEMAS['line_feed']}, action string", LINE_KEY
        )

    def load(self, lines: DataFrame) -> None:
        """Overwrite the table with the cleaned ``lines``, setting ``action`` to ``kept``."""
        audit_columns = {
            "delivery_id": lit(None),
            "arrived_at": lit(None),
            "action": lit("kept"),
        }
        self.replace(
            self.next_batch(), deduplicated_lines(lines).withColumns(audit_columns)
        )

    def upsert(self, feed: DataFrame) -> None:
        """Upsert the feed's valid rows, writing only new or changed lines.

        Keeps the latest arrival per key across this feed and the stored rows, so the result is the same
        however a feed is batched, ordered or replayed.
        """
        arrival_columns = ["arrived_at", "delivery_id"]
        latest = deduplicate_valid_lines(feed, [desc(name) for name in arrival_columns])
        # Filter to the feed's transactions first to avoid joining against the full table.
        existing = self.read(
            matching=prepare_lookup_table(feed.select("transaction_id").distinct())
        )
        new = latest.alias("new")
        old = existing.alias("old")

        join_condition = [equal_null(f"new.{name}", f"old.{name}") for name in LINE_KEY]
        # Unmatched keys and lines from a full load produce a struct of nulls, which sorts before any arrival.
        new_arrival, old_arrival = (
            struct(*(f"{side}.{name}" for name in arrival_columns))
            for side in ("new", "old")
        )
        action = when(col("old.action").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        upserts = new.join(old, join_condition, "left").filter(
            new_arrival > old_arrival
        )
        self.commit(self.next_batch(), upserts.select("new.*", action.alias("action")))

    def _unchanged(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the snapshot rows that are not superseded by ``changes``.

        A key's action never changes to or from ``inserted``, so only updates can replace lines from the full load.
        As long as the updates can be broadcast, those lines are not shuffled, regardless of the number of inserts.
        """
        is_inserted = col("action").eqNullSafe("inserted")
        base_lines = super()._unchanged(
            snapshot.filter(~is_inserted),
            prepare_lookup_table(changes.filter(~is_inserted).select(*LINE_KEY)),
        )
        if snapshot.filter(is_inserted).isEmpty():
            return base_lines
        return base_lines.unionByName(
            super()._unchanged(
                snapshot.filter(is_inserted), changes.filter(is_inserted)
            )
        )


class PublishedRules:
    """The rule table for downstream consumers and its per-period change log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(spark, f"{path}/rules", _RULES_SCHEMA)
        self.change_log = AppendTable(spark, f"{path}/change_log", _RULE_CHANGES_SCHEMA)

    def publish(self, period: int, rules: DataFrame) -> DataFrame:
        """Overwrite the table with ``rules``, and log and return the changes since the previous period.

        Readers see the old rules until the new ones are fully written.
        """
        rules = materialize(rules)
        changes = diff_rules(self.table.read(before=period), rules)
        logged_changes = self.change_log.commit(
            period, changes.withColumn("period", lit(period))
        )
        self.table.replace(period, rules)
        return logged_changes.drop("period")
