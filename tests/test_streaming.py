"""Tests that streaming jobs recover from crashes without data loss or duplicates, and handle arbitrarily late data."""

import datetime as dt
import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_reference_sql,
)
from tests.shop import (
    NEW_YEAR,
    to_csv,
    to_feed,
    make_line,
    make_lines_df,
    baskets_to_lines,
    make_shop_tables,
)
from tillwise.plans import streams
from tillwise.plans.registry import QUERIES
from tillwise.sources.batch_tables import AppendTable
from tillwise.sources.tables import SCHEMAS, inline_table, save_table, table_path
from tillwise.streaming.carts import HeavyHitterPairTracker, summarize_partitions
from tillwise.streaming.deliveries import ExportLoader, watch_folder
from tillwise.streaming.lines import LineCleaner
from tillwise.streaming.patterns import PairCounter
from tillwise.streaming.trips import TripBuilder

QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == streams.__name__ and get_reference_sql(query)
]


@pytest.fixture
def resumed(monkeypatch):
    """Return a runner that crashes a job between its second batch's write and checkpoint commit, then restarts it."""
    original_write = AppendTable._write

    def write_and_crash(table, kind, batch_id, df):
        original_write(table, kind, batch_id, df)
        if batch_id == 1:
            raise RuntimeError("made-up crash")

    def crash_and_restart(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(AppendTable, "_write", write_and_crash)
            job()
        return job()

    return crash_and_restart


def ingest_and_process(job, lines):
    """Append lines to the job's landing directory and process all available data."""
    landing_dir = f"{job.folder}/landing"
    inline_table(job.spark, SCHEMAS["line_feed"], to_feed(lines)).write.mode(
        "append"
    ).parquet(landing_dir)
    return job.catch_up(
        job.spark.readStream.schema(SCHEMAS["line_feed"]).parquet(landing_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_resumed_stream_matches_reference_sql(spark, shop_dir, tmp_path, resumed, name):
    result_df = resumed(lambda: QUERIES[name](spark, shop_dir, str(tmp_path)))
    assert_matches_sql(result_df, shop_dir, get_reference_sql(QUERIES[name]))


def test_resumed_cleaner_deduplicates_by_key_and_quarantines_invalid_lines(
    spark, shop_dir, tmp_path
):
    feed = make_shop_tables()["line_feed"]
    valid_by_id = {
        sale.delivery_id: sale for sale in feed if brute_force.is_valid(sale)
    }
    streams.stream_clean_lines(spark, shop_dir, str(tmp_path))
    # Simulate a crash between writing the last batch and committing it to the checkpoints.
    commit_files = list(tmp_path.glob("checkpoints/*/commits/*2*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()

    rows = collect_rows(streams.stream_clean_lines(spark, shop_dir, str(tmp_path)))
    assert all(row[1:] == valid_by_id[row[0]][2:] for row in rows)
    keys = {(sale.transaction_id, sale.product_id) for sale in valid_by_id.values()}
    assert_same_rows([(row[1], row[4]) for row in rows], keys)
    quarantine_df = LineCleaner(spark, str(tmp_path)).quarantined()
    assert_same_rows(
        quarantine_df.drop("reason"),
        [sale for sale in feed if sale.delivery_id not in valid_by_id],
    )


def test_heavy_hitter_counts_are_exact_when_all_pairs_fit_in_counters(spark, shop_dir):
    carts = [
        {name for name in cart[-1] or () if (name or "").strip(" ")}
        for cart in make_shop_tables()["checkout_carts"]
    ]
    counts = brute_force.count_pairs(carts)
    expected = [(*pair, freq, sum(counts.values())) for pair, freq in counts.items()]
    assert_same_rows(streams.approx_heavy_pairs(spark, shop_dir), expected)


def test_heavy_hitter_error_bounds_hold_with_far_fewer_counters_than_pairs(
    spark, medium_dir, tmp_path, resumed
):
    path = table_path(medium_dir, "checkout_carts")
    job = HeavyHitterPairTracker(spark, str(tmp_path), 0.002, 0.001)
    carts = [row.products or () for row in spark.read.parquet(path).collect()]
    counts = brute_force.count_pairs(
        {name for name in cart if (name or "").strip(" ")} for cart in carts
    )
    total = sum(counts.values())
    rows = collect_rows(resumed(lambda: job.replay(path, SCHEMAS["checkout_carts"])))
    assert job.summary.read().count() <= 1001 < len(counts) / 10
    assert {row[3] for row in rows} == {total}
    assert {row[:2] for row in rows} >= {
        pair for pair, freq in counts.items() if freq >= 0.002 * total
    }
    assert all(
        0.001 * total <= row[2] <= counts[row[:2]] <= row[2] + 0.001 * total
        for row in rows
    )


def test_partition_summaries_have_bounded_size_and_undercount(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr("tillwise.streaming.carts.POOLED_PAIRS", 100)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    pairs_df = spark.range(0, 6000, 1, 2).selectExpr(
        "'Jam' AS product_a", "IF(id % 3 = 0, 'Tea', string(id)) product_b"
    )
    rows = summarize_partitions(pairs_df, 9).collect()
    assert len(rows) == 2 * 9 and all(
        row.freq <= 1 for row in rows if row.product_b != "Tea"
    )
    assert (
        2000 - 6000 / 10
        <= sum(row.freq for row in rows if row.product_b == "Tea")
        <= 2000
    )
    assert summarize_partitions(pairs_df.filter("product_b = ''"), 9).count() == 0


def test_late_line_retracts_pairs_of_replaced_product_name(spark, tmp_path):
    job = PairCounter(spark, str(tmp_path), min_freq=1)
    assert_same_rows(
        ingest_and_process(
            job,
            [make_line("T1", "Jam"), make_line("T1", "Tea"), make_line("T2", "Jam")],
        ),
        [("Jam", "Tea", 1, 0.5)],
    )
    assert_same_rows(
        ingest_and_process(
            job, [make_line("T1", "Chai", product_id="Tea"), make_line("T1", "Jam")]
        ),
        [("Chai", "Jam", 1, 0.5)],
    )


def test_late_line_merges_two_trips(spark, tmp_path):
    times = [
        NEW_YEAR + dt.timedelta(minutes=minutes) for minutes in (0, 30, 60, 90.001)
    ]
    first, middle, last, separate = (
        make_line(f"T{n}", f"Product {n % 2}", timestamp=time)
        for n, time in enumerate(times)
    )
    job = TripBuilder(spark, str(tmp_path))
    assert ingest_and_process(job, [first, last, separate]).count() == 3
    expected_trips = [
        ("C1", times[0], times[2], 3, 2),
        ("C1", times[3], times[3], 1, 1),
    ]
    assert_same_rows(ingest_and_process(job, [middle, last]), expected_trips)


def test_very_late_line_reads_only_date_partitions_of_its_trip(
    spark, tmp_path, monkeypatch
):
    job = TripBuilder(spark, str(tmp_path))
    original_load = AppendTable._load
    scanned_dates = set()
    midnights = [NEW_YEAR + dt.timedelta(days=days) for days in range(1, 21)]
    offsets = [dt.timedelta(minutes=minutes) for minutes in (-10, 10, 40)]
    ingest_and_process(
        job,
        [
            make_line("T1", "Jam", timestamp=midnight + offset)
            for midnight in midnights
            for offset in offsets[:2]
        ],
    )

    def load_and_record_partitions(table, *args):
        df = original_load(table, *args)
        scanned_dates.update(
            re.findall(r"filed_on=([\d-]+)", " ".join(df.inputFiles()))
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "_load", load_and_record_partitions)
        patch.setattr(TripBuilder, "result", lambda _: None)
        ingest_and_process(
            job, [make_line("T2", "Tea", timestamp=midnights[1] + offsets[2])]
        )
    assert scanned_dates == {"2025-01-02", "2025-01-03"}
    assert job.result().count() == 20
    extended_trip = ("C1", midnights[1] + offsets[0], midnights[1] + offsets[2], 2, 2)
    assert_same_rows(job.result().filter("transactions > 1"), [extended_trip])


def test_offers_match_earliest_sale_regardless_of_arrival_order(spark, tmp_path):
    rng = random.Random(0)

    def random_timestamp():
        return NEW_YEAR + dt.timedelta(hours=12 * rng.randrange(50))

    def random_customer_id():
        return rng.choice([None, "C1", "C1", "C1", *(f"C{i}" for i in range(12))])

    sales = [
        make_line(
            f"T{n}",
            rng.choice(["Jam", "Tea"]),
            customer_id=random_customer_id(),
            timestamp=random_timestamp(),
        )
        for n in range(90)
    ]
    carts = [
        (
            n,
            random_customer_id(),
            random_timestamp(),
            [rng.choice(["Jam", "Tea", "Soap"])],
        )
        for n in range(400)
    ]
    save_table(
        make_lines_df(spark, baskets_to_lines([["Jam", "Tea"]])),
        str(tmp_path),
        "purchase_lines",
    )
    for name, rows in (
        ("line_feed", to_feed(sales + sales[:9])),
        ("checkout_carts", carts),
    ):
        save_table(inline_table(spark, SCHEMAS[name], rows), str(tmp_path), name)

    expected = []
    for cart_id, customer_id, requested_at, (product,) in carts:
        offer, expires_at = {"Jam": "Tea", "Tea": "Jam"}.get(
            product
        ), requested_at + dt.timedelta(weeks=1)
        candidates = (
            sale
            for sale in sales
            if (sale.customer_id, sale.product_name) == (customer_id, offer)
        )
        matches = [
            (sale.timestamp, sale.transaction_id)
            for sale in candidates
            if requested_at <= sale.timestamp < expires_at
        ]
        if customer_id and offer:
            expected.append(
                (
                    cart_id,
                    offer,
                    *min(matches, default=(None, None)),
                    customer_id == "C1",
                )
            )
    assert_same_rows(streams.stream_offer_conversions(spark, str(tmp_path)), expected)


def test_watched_folder_deduplicates_files_by_content(spark, tmp_path):
    job = ExportLoader(spark, str(tmp_path / "job"))
    export = to_csv([make_line("T1", "Jam"), make_line("T2", "Tea")])
    files_by_day = {
        "monday": {"north.csv": export},
        "tuesday": {"north.csv": export, "south.csv": "a,b\n1,2"},
    }
    for day, files in files_by_day.items():
        (tmp_path / "landing" / day).mkdir(parents=True)
        for name, content in files.items():
            (tmp_path / "landing" / day / name).write_text(content)
        result_df = job.catch_up(watch_folder(spark, str(tmp_path / "landing")))
    assert_same_rows(
        result_df.drop("last_received_at"),
        [("north.csv", 2, 0, 1, 2), ("south.csv", 1, 1, 0, 0)],
    )
    assert_same_rows(
        job.lines.read().select("transaction_id", "product_name"),
        [("T1", "Jam"), ("T2", "Tea")],
    )
    assert_same_rows(
        job.refused().select("file_name", "status"), [("south.csv", "missing_columns")]
    )
