"""Test that stored tables stay consistent when updates are batched, replayed or interrupted."""

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.shop import (
    NEW_YEAR,
    to_feed,
    make_baskets_df,
    make_line,
    make_lines_df,
    baskets_to_lines,
    random_lines,
)
from tillwise import MissingResultsError, Thresholds, mine
from tillwise.jobs.itemset_store import ItemsetStore
from tillwise.jobs.maintenance import CleanLineTable, PublishedRules
from tillwise.operators.rules import RULE_COLUMNS
from tillwise.sources.tables import SCHEMAS, inline_table

THRESHOLDS = Thresholds(0.1)


def assert_store_matches_lines(store, lines):
    baskets = brute_force.baskets(lines).values()
    expected = brute_force.itemsets(baskets, THRESHOLDS.min_count(len(baskets)))
    rows = [(list(items), freq) for items, freq in expected.items()]
    assert_same_rows(store.itemsets().select("items", "freq"), rows)


def test_upsert_is_idempotent_and_independent_of_batching(spark, tmp_path):
    feed = to_feed(random_lines(2, 40, first=20))
    single_batch, multi_batch = (
        CleanLineTable(spark, f"{tmp_path}/{name}") for name in ("whole", "split")
    )
    for table, batches in (
        (single_batch, [feed]),
        (multi_batch, [feed[90:], feed[:90], feed]),
    ):
        table.load(make_lines_df(spark, random_lines(1, 40)))
        for batch in batches:
            table.upsert(inline_table(spark, SCHEMAS["line_feed"], batch))
    assert {row[-1] for row in collect_rows(single_batch.read())} == {
        "kept",
        "updated",
        "inserted",
    }
    assert_same_rows(multi_batch.read(), collect_rows(single_batch.read()))


def test_read_after_upsert_uses_broadcast_join(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = CleanLineTable(spark, str(tmp_path))
    table.load(make_lines_df(spark, random_lines(1, 40)))
    table.upsert(
        inline_table(
            spark, SCHEMAS["line_feed"], to_feed(random_lines(2, 40, first=20))
        )
    )
    plan = get_physical_plan(table.read())
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_upsert_replaces_inserted_lines_already_in_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwise.sources.batch_tables.MIN_BATCHES_PER_SNAPSHOT", 2)
    table = CleanLineTable(spark, str(tmp_path))
    table.load(make_lines_df(spark, [make_line("T1", "Jam"), make_line("T2", "Jam")]))
    for delivery_id in (5, 6):
        lines = [
            make_line(transaction_id, "Jam", quantity=delivery_id)
            for transaction_id in ("T2", "T3")
        ]
        table.upsert(
            inline_table(
                spark,
                SCHEMAS["line_feed"],
                [(delivery_id, NEW_YEAR, *line) for line in lines],
            )
        )
    expected = [("T1", None, "kept"), ("T2", 6, "updated"), ("T3", 6, "inserted")]
    assert_same_rows(
        table.read().select("transaction_id", "delivery_id", "action"), expected
    )


def test_refresh_finds_new_itemsets_without_full_recompute(
    spark, tmp_path, monkeypatch
):
    store = ItemsetStore(spark, str(tmp_path), THRESHOLDS)
    old = random_lines(1)
    store.load(make_lines_df(spark, old))
    monkeypatch.delattr(ItemsetStore, "_mine")
    updates = [
        make_line(line.transaction_id, "A jam", product_id="P2")
        for line in old
        if line.product_name == "Jam"
    ]
    new = baskets_to_lines([["Rare 1", "Rare 2"]] * 50, prefix="N") + updates

    changes = {
        tuple(row["items"]): row
        for row in store.refresh(make_lines_df(spark, new)).collect()
    }
    assert_store_matches_lines(store, old + new)
    before, after = (
        brute_force.itemsets(brute_force.baskets(lines).values())
        for lines in (old, old + new)
    )
    assert all(
        (row.old_freq, row.new_freq) == (before.get(s, 0), after.get(s, 0))
        for s, row in changes.items()
    )
    assert [changes[s].status for s in [("Rare 1", "Rare 2"), ("Jam",), ("Milk",)]] == [
        "entered",
        "left",
        "stayed",
    ]

    replay_changes = store.refresh(make_lines_df(spark, new)).collect()
    assert all(
        row.status == "stayed" and row.old_freq == row.new_freq
        for row in replay_changes
    )
    assert_store_matches_lines(store, old + new)


def test_refresh_finds_itemset_that_becomes_frequent_over_small_batches(
    spark, tmp_path
):
    store = ItemsetStore(spark, str(tmp_path), THRESHOLDS)
    lines = baskets_to_lines([["Bread"]] * 186 + [["Jam", "Tea"]] * 14)
    store.load(make_lines_df(spark, lines))
    for batch_prefix in "AB":
        new = baskets_to_lines([["Jam", "Tea"]] * 4, prefix=batch_prefix)
        store.refresh(make_lines_df(spark, new))
        lines += new
        assert_store_matches_lines(store, lines)
    assert store.itemsets().count() == 4


@pytest.mark.parametrize(("loaded", "fed"), [(0, 5), (0, 59), (59, 1)])
def test_refresh_avoids_combinatorial_explosion_on_infrequent_large_baskets(
    spark, tmp_path, loaded, fed
):
    store = ItemsetStore(spark, str(tmp_path))
    large_basket = [f"Trade {number}" for number in range(30)]
    store.load(
        make_lines_df(
            spark,
            baskets_to_lines(
                [["Bread", "Jam"], ["Tea"]] * 3000 + [large_basket] * loaded
            ),
        )
    )
    changes_df = store.refresh(
        make_lines_df(spark, baskets_to_lines([large_basket] * fed, prefix="N"))
    )
    expected = [
        (items, 3000, "stayed")
        for items in (["Bread"], ["Jam"], ["Tea"], ["Bread", "Jam"])
    ]
    assert_same_rows(changes_df.select("items", "new_freq", "status"), expected)


def test_failed_refresh_can_be_retried(spark, tmp_path, monkeypatch):
    store = ItemsetStore(spark, str(tmp_path), THRESHOLDS)
    old = random_lines(1, 60)
    new = random_lines(2, 60, first=30)
    with pytest.raises(MissingResultsError):
        store.refresh(make_lines_df(spark, new))
    store.load(make_lines_df(spark, old))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ItemsetStore, "_save")
        store.refresh(make_lines_df(spark, new))
    assert_store_matches_lines(store, old)
    store.refresh(make_lines_df(spark, new))
    assert_store_matches_lines(store, old + new)


def test_publish_is_idempotent_per_period(spark, tmp_path):
    old_df, new_df = (
        mine(make_baskets_df(spark, [["a", "b"], ["a", item]])).rules for item in "cd"
    )
    published = PublishedRules(spark, str(tmp_path))
    published.publish(0, old_df)
    changes = collect_rows(published.publish(1, new_df))
    assert sorted(row[2] for row in changes) == [
        "delete",
        "delete",
        "insert",
        "insert",
        "update",
        "update",
    ]
    assert_same_rows(published.publish(1, new_df), changes)
    assert_same_rows(published.table.read(), collect_rows(new_df.select(*RULE_COLUMNS)))
    assert published.change_log.read().count() == 4 + 6
