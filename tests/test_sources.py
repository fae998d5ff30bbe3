"""Tests for dataset and export readers, and for the batch tables that store results."""

import datetime as dt
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    assert_true,
    col,
    isnull,
    spark_partition_id,
    substring_index,
    url_decode,
)

from tests.comparing import assert_same_rows, collect_rows
from tests.shop import NEW_YEAR, to_csv, make_line, make_lines_df, random_lines
from tillwise.errors import InputError
from tillwise.plans import preparation, runs
from tillwise.sources import batch_tables, exports, files
from tillwise.sources.batch_tables import AppendTable, CounterTable, UpsertTable
from tillwise.sources.csv_files import write_csv
from tillwise.sources.purchases import LINE_COLUMNS, read_catalog, read_purchases
from tillwise.sources.results import REFUSED_FILES_REPORT, ResultsFolder
from tillwise.sources.tables import inline_table

HEADER = ",".join(LINE_COLUMNS)


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "there is no dataset"),
        ("", "is empty"),
        (f"{HEADER}\n", "has no rows"),
        (
            HEADER.replace("product_name", "Product_Name").replace(",price", "\nT1"),
            "product_name, price$",
        ),
    ],
)
def test_invalid_dataset_raises_descriptive_error(spark, tmp_path, content, message):
    if content is not None:
        (tmp_path / "sales.csv").write_text(content)
    with pytest.raises(InputError, match=message):
        read_purchases(spark, str(tmp_path / "sales.csv"))


def test_csv_columns_are_matched_by_name_and_malformed_values_become_null(
    spark, tmp_path
):
    (tmp_path / "sales.csv").write_text(
        "note,price,quantity,category,product_name,product_id,timestamp,customer_id,transaction_id\n"
        'x,2.5,3,Pantry,"Salt, ""fine""",0012,2025-01-01 00:00:00,C1,T1\n'
        "x,cheap,two,,Jam,P2,2025-02-30 10:00:00,,T12\n"
    )
    assert_same_rows(
        read_purchases(spark, str(tmp_path)),
        [
            ("T1", "C1", NEW_YEAR, "0012", 'Salt, "fine"', "Pantry", 3.0, 2.5),
            ("T12", None, None, "P2", "Jam", None, None, None),
        ],
    )


def test_csv_round_trip_preserves_lines(spark, tmp_path):
    edge_cases = [
        '"',
        '""',
        "#1",
        "a\r\nb",
        "a\rb",
        "\n",
        "\\",
        '\\"',
        ",",
        "null",
        "NULL",
        " x ",
        "\ufeffx",
    ]
    precise_ts = NEW_YEAR + dt.timedelta(microseconds=123_456)
    lines = random_lines(6, 100) + [
        make_line(text, text, timestamp=precise_ts, price=1e-7) for text in edge_cases
    ]
    path = write_csv(make_lines_df(spark, lines), str(tmp_path), "sales")
    expected = [
        sale if sale.quantity is None else sale._replace(quantity=float(sale.quantity))
        for sale in lines
    ]
    assert_same_rows(read_purchases(spark, path, multiline=True), expected)


def test_parquet_format_is_detected_from_directory_contents(spark, tmp_path):
    make_lines_df(spark, [make_line("T1", "Jam")]).write.partitionBy(
        "category"
    ).parquet(str(tmp_path / "sales"))
    assert_same_rows(
        read_purchases(spark, str(tmp_path / "sales")), [make_line("T1", "Jam")]
    )


def test_read_catalog_accepts_purchase_lines(spark, tmp_path):
    categories = ["Spreads", "Spreads", "PANTRY", None, None, None]
    (tmp_path / "sales.csv").write_text(
        to_csv(make_line("T1", "Jam", category=category) for category in categories)
    )
    assert_same_rows(
        read_catalog(spark, str(tmp_path / "sales.csv")), [("Jam", "Spreads")]
    )


def test_export_parser_accepts_only_plain_decimals_and_valid_timestamps(spark):
    timestamps = ["2025-01-01 00:00:00", "2025-02-30 00:00:00", "2025-1-1 00:00:00", ""]
    records = zip(timestamps, ["-0.50", "1e3", " 1", "1."], strict=True)
    content = "\n".join(
        [HEADER, *(f"T1,,{timestamp},,,,{quantity}" for timestamp, quantity in records)]
    )
    parsed_df = exports.parse_export_lines(
        inline_table(spark, "file_id bigint, content string", [(1, content)])
    )
    assert_same_rows(
        parsed_df.select("record_number", "timestamp", "quantity"),
        [(1, NEW_YEAR, -0.5), (2, None, None), (3, None, None), (4, None, None)],
    )


def test_large_export_is_parsed_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(exports, "LARGE_FILE_BYTES", 5000)
    contents = [to_csv(random_lines(1, 100)), to_csv(random_lines(2, 3)), None]
    deliveries_df = inline_table(
        spark, "file_id bigint, content string", enumerate(contents)
    )
    lines_df = exports.parse_export_lines(deliveries_df, largest_bytes=len(contents[0]))
    assert_same_rows(lines_df, collect_rows(exports.parse_export_lines(deliveries_df)))
    partitions = {
        pid
        for file_id, pid in lines_df.select("file_id", spark_partition_id()).collect()
        if file_id == 0
    }
    assert len(partitions) > 1


def test_read_folder_uses_per_file_headers_across_input_splits(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    large_file_lines = [
        make_line(f"T{i}", "Salt, Pepper", quantity=1.0) for i in range(100)
    ]
    single_line = make_line("T0", "Jam", quantity=0.5)
    contents = {
        "large file.csv": "\n" + to_csv(large_file_lines),
        "reordered.csv": to_csv(
            [single_line], ("extra", *reversed(LINE_COLUMNS)), "\r\n"
        ),
        "narrow.csv": to_csv([single_line], LINE_COLUMNS[:-2]),
        "header.csv": HEADER,
        "blank.csv": "\r\n",
        "zero.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    result = exports.read_folder(spark, str(tmp_path))
    assert_same_rows(result.lines, [*large_file_lines, single_line])
    assert_same_rows(
        result.verdicts.withColumn(
            "path", url_decode(substring_index("path", "/", -1))
        ),
        [
            ("large file.csv", "ok", 100, ""),
            ("reordered.csv", "ok", 1, ""),
            ("narrow.csv", "missing_columns", 1, "quantity, price"),
            ("header.csv", "no_rows", 0, ""),
            ("blank.csv", "empty", 0, None),
            ("zero.csv", "empty", 0, None),
        ],
    )


@pytest.mark.parametrize(("file_bytes", "most_files"), [(10**6, 4), (3000, 7)])
def test_staging_compacts_files_and_preserves_lines_and_validation_results(
    spark, monkeypatch, file_bytes, most_files
):
    monkeypatch.setattr(exports, "UNPACKED_FILE_BYTES", file_bytes, raising=False)
    sales = [make_line(f"T{i}", "Salt, Pepper", quantity=1.0) for i in range(60)]
    contents = [
        None,
        "",
        "\r\n",
        HEADER,
        to_csv(sales[:1], LINE_COLUMNS[:-1]),
        to_csv(sales[:3], LINE_COLUMNS[:-1]),
    ]
    contents += [to_csv([sale], LINE_COLUMNS[::-1]) for sale in sales[:10]]
    contents += ["\ufeff" + to_csv([sale]) for sale in sales[10:20]]
    contents += ["\n" + to_csv([sale], newline="\r\n") for sale in sales[20:40]]
    contents += [to_csv([sale]).rstrip() for sale in sales[40:]]
    rows = [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]
    deliveries_df = inline_table(
        spark, "file_id bigint, file_name string, content string", rows
    )

    staging_dir = exports.stage_exports(deliveries_df)
    assert len(list(Path(staging_dir).rglob("part-*"))) <= most_files
    Path(staging_dir, "stray.csv").write_text(HEADER)
    result = exports.read_folder(spark, staging_dir)
    assert_same_rows(result.lines, sales)
    assert_same_rows(
        exports.match_results_to_deliveries(result.verdicts, deliveries_df).select(
            "file_id", "file_name", *exports.VERDICT_COLUMNS
        ),
        [
            (None, "stray.csv", "no_rows", 0, ""),
            (0, "0.csv", "not_found", 0, None),
            (1, "1.csv", "empty", 0, None),
            (2, "2.csv", "empty", 0, None),
            (3, "3.csv", "no_rows", 0, ""),
            (4, "4.csv", "missing_columns", 1, "price"),
            (5, "5.csv", "missing_columns", 3, "price"),
            *((file_id, name, "ok", 1, "") for file_id, name, _ in rows[6:]),
        ],
    )


@pytest.mark.parametrize(
    ("query", "results"),
    [(runs.csv_exports_to_rules, "results"), (runs.shop_rule_comparison, "")],
)
def test_report_lists_every_delivery_that_fails_validation(
    spark, shop_dir, tmp_path, query, results
):
    query(spark, shop_dir, str(tmp_path))
    expected_df = exports.refused(preparation.csv_export_validation(spark, shop_dir))
    report_df = ResultsFolder(spark, str(tmp_path / results)).read_optional(
        REFUSED_FILES_REPORT
    )
    assert_same_rows(report_df.select(expected_df.columns), collect_rows(expected_df))
    assert {row.status for row in report_df.collect()} == {
        "not_found",
        "empty",
        "no_rows",
        "missing_columns",
    }


def test_read_skips_listing_directories_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SHELF", 2)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 3, 5, 900):
        (table.replace if batch_id == 5 else table.commit)(
            batch_id, spark.range(batch_id, batch_id + 1)
        )
    monkeypatch.setattr(files, "matching", listing_spy := Mock(wraps=files.matching))
    assert_same_rows(table.read(), [(5,), (900,)])
    assert listing_spy.call_count == 3
    assert_same_rows(table.read(before=5), [(0,), (3,)])


@pytest.mark.parametrize("batches_per_snapshot", [2, 32])
def test_batch_tables_append_upsert_and_sum(
    spark, tmp_path, monkeypatch, batches_per_snapshot
):
    monkeypatch.setattr(batch_tables, "MIN_BATCHES_PER_SNAPSHOT", batches_per_snapshot)
    schema = "name string, n bigint"
    append_table = AppendTable(spark, f"{tmp_path}/appended", schema)
    upsert_table = UpsertTable(spark, f"{tmp_path}/upserted", schema, ["name"])
    counter_table = CounterTable(spark, f"{tmp_path}/added", "name string", ["n"])
    batches = [[("a", 1), (None, 1)], [("a", -1), ("b", 2)], [(None, 5)]]
    for table in (append_table, upsert_table, counter_table):
        for batch_id in (0, 1, 1, 2):
            table.commit(batch_id, inline_table(spark, schema, batches[batch_id]))
        assert table.next_batch() == 3
        assert_same_rows(table.read(before=1), batches[0])
    assert_same_rows(append_table.read(), [row for batch in batches for row in batch])
    assert_same_rows(upsert_table.read(), [("a", -1), ("b", 2), (None, 5)])
    assert_same_rows(counter_table.read(), [("b", 2), (None, 6)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.replace(0, spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            1, spark.range(9).filter(isnull(assert_true(col("id") < 8, "stopped")))
        )
    assert Path(table._folder("snapshot", 1)).exists()
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.next_batch() == 1
