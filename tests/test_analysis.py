"""End-to-end tests for the batch jobs and CLI, from CSV input to writing and reloading results."""

import csv
import json
import logging
from collections import Counter
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.shop import to_csv, baskets_to_lines
from tillwise import (
    Dashboard,
    MissingResultsError,
    Thresholds,
    cli,
    read_catalog,
    run_analysis,
)
from tillwise.jobs.analysis import prepare_dataset, publish_insights
from tillwise.jobs.dashboard import read_scaling_report, read_summary_fields
from tillwise.plans import runs, runs_sql
from tillwise.plans.registry import QUERIES
from tillwise.sources import results
from tillwise.sources.results import ResultsFolder

BASKETS = [["Bread", "Butter"]] * 4 + [["Bread", "Butter", "Jam"]] * 2
BASKETS += [["Bread"], ["Milk"], ["Milk"], ["Milk", "Jam"]]


def text_of(folder: Path) -> str:
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))


def read_report(folder: Path) -> list[dict]:
    return list(csv.DictReader(text_of(folder).splitlines()))


@pytest.fixture(scope="module")
def dataset(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("dataset") / "sales.csv"
    lines = [
        line._replace(category=f"Aisle {line.product_name[0]}")
        for line in baskets_to_lines(BASKETS)
    ]
    path.write_text(
        to_csv([*lines, lines[0], lines[1]._replace(transaction_id="T99", price=0.0)])
    )
    return str(path)


@pytest.fixture(scope="module")
def finished(spark, dataset, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("results")
    assert (
        cli.main(
            [
                "analyse",
                dataset,
                str(folder),
                "--min-support",
                "0.2",
                "--min-confidence",
                "0.3",
            ]
        )
        == 0
    )
    assert (
        cli.main(["scaling", dataset, str(folder), "--transactions", "6", "500"]) == 0
    )
    return folder


def test_analysis_writes_sorted_reports_summary_and_log(finished):
    itemsets = read_report(finished / results.ITEMSET_REPORT)
    rules = read_report(finished / results.RULE_REPORT)
    assert itemsets[:2] == [
        {"items": "Bread", "num_items": "1", "freq": "7", "support": "0.7"},
        {"items": "Bread, Butter", "num_items": "2", "freq": "6", "support": "0.6"},
    ]
    sort_keys = [
        (round(float(rule["lift"]), 9), float(rule["confidence"])) for rule in rules
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)
    assert (
        len(
            {
                insight["insight_type"]
                for insight in read_report(finished / results.INSIGHT_REPORT)
            }
        )
        == 5
    )

    summary = json.loads(text_of(finished / results.SUMMARY))
    assert summary["parameters"] == {"minSupport": 0.2, "minConfidence": 0.3}
    assert list(summary["dataset"].values()) == [21, 19, 1, 10, 4]
    assert summary["results"]["num_association_rules"] == len(rules)
    assert summary["results"]["fpgrowth_fit_time_seconds"] > 0
    assert summary["rule_quality"]["max_lift"] == 1.6667
    assert "duplicates_removed 1" in text_of(finished / results.RUN_LOG)


def test_scaling_report_has_counts_and_timings_per_size(finished):
    rows = read_report(finished / results.SCALING_REPORT)
    assert [row["dataset_size_transactions"] for row in rows] == ["6", "11"]
    assert all(
        float(row["total_time_sec"]) > 0 and float(row["throughput_txn_per_sec"]) > 0
        for row in rows
    )


def test_logs_funnel_and_insight_counts_by_type(spark, dataset, finished, caplog):
    with caplog.at_level(logging.INFO, "tillwise"):
        prepare_dataset(spark, dataset)
        insights = publish_insights(spark, str(finished), read_catalog(spark, dataset))
    funnel, per_type = (
        message.partition(": ")[2].split(", ") for message in caplog.messages
    )
    assert [int(entry.split()[1]) for entry in funnel] == [
        21,
        21,
        21,
        21,
        20,
        1,
        19,
        10,
        4,
    ]
    counts = Counter(row.insight_type for row in insights.collect())
    assert (
        sorted(per_type) == sorted(f"{name} {count}" for name, count in counts.items())
        and len(counts) == 5
    )


def test_summary_panel_matches_run_metrics(spark, shop_dir, tmp_path):
    rows = runs.summary_panel(spark, shop_dir, str(tmp_path)).collect()
    aliases = {"minSupport": "min_support", "minConfidence": "min_confidence"}
    values = [
        (aliases.get(name := row.field.split(".")[-1], name), row.value)
        for row in rows
        if row.value is not None
    ]
    assert_same_rows(
        values, collect_rows(run_sql(shop_dir, runs_sql.SUMMARY_PANEL_VALUES))
    )
    assert len(rows) == 17 and all(row.shown for row in rows)
    assert text_of(tmp_path / results.SUMMARY).count("\n  ") > 17


def test_scaling_panel_has_expected_counts_and_consistent_timings(spark, shop_dir):
    rows = sorted(runs.scaling_panel(spark, shop_dir).collect())
    expected = sorted(collect_rows(run_sql(shop_dir, runs_sql.SCALING_STUDY)))
    assert [(*row[:5], *row[8:10]) for row in rows] == [
        (n, *row[1:]) for n, row in enumerate(expected, start=1)
    ]
    assert all(
        abs(row.total_time_sec - row.preprocessing_time_sec - row.fpgrowth_time_sec)
        <= 0.002
        for row in rows
    )


def test_panels_handle_missing_empty_and_external_reports(spark, tmp_path, caplog):
    assert (
        read_summary_fields(spark, str(tmp_path)).isEmpty()
        and read_scaling_report(spark, str(tmp_path)).isEmpty()
    )
    (tmp_path / results.SCALING_REPORT).write_text("")
    assert (
        read_scaling_report(spark, str(tmp_path)).isEmpty()
        and caplog.text.count("no scaling report") == 2
    )

    summary = {
        "rule_quality": {"avg_lift": None, "max_lift": 2},
        "extra": 1,
        "parameters": {"minSupport": 0.05},
    }
    (tmp_path / results.SUMMARY).write_text(json.dumps(summary, indent=2))
    (tmp_path / results.SCALING_REPORT).write_text(
        "total_time_sec,x,dataset_size_transactions\n2.5,,100\n1,,20\n1,,20"
    )
    fields = read_summary_fields(spark, str(tmp_path)).dropna()
    assert_same_rows(
        fields,
        [
            ("parameters.minSupport", 0.05, "0.05"),
            ("rule_quality.max_lift", 2.0, "2.0"),
        ],
    )
    report = read_scaling_report(spark, str(tmp_path)).select(
        "position", "dataset_size_transactions", "total_time_sec"
    )
    assert_same_rows(report, [(1, 20, 1.0), (2, 20, 1.0), (3, 100, 2.5)])


def test_rerun_without_rules_overwrites_results_and_preserves_other_files(
    spark, dataset, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    run_analysis(spark, dataset, str(tmp_path))
    summary = run_analysis(spark, dataset, str(tmp_path), Thresholds(1.0)).first()
    assert tuple(summary.rule_quality) == (None, None, None, None, 0)
    assert (
        text_of(tmp_path / results.ITEMSET_REPORT) == "items,num_items,freq,support\n"
    )
    assert (
        text_of(tmp_path / results.INSIGHT_REPORT)
        == "insight_type,detail,metric,value\n"
    )
    assert "WARNING" in text_of(tmp_path / results.RUN_LOG)
    assert (tmp_path / "notes.txt").read_text() == "kept"
    assert_same_rows(Dashboard(spark, str(tmp_path)).filter_bounds(), [(0, None, 1.0)])
    with pytest.raises(MissingResultsError, match="empty: .*itemsets, .*rules"):
        publish_insights(spark, str(tmp_path), read_catalog(spark, dataset))


def test_builds_insights_from_plain_csv_reports(spark, dataset, finished, tmp_path):
    for name in (results.ITEMSET_REPORT, results.RULE_REPORT):
        (tmp_path / name).write_text(text_of(finished / name))
    assert cli.main(["insights", str(tmp_path), dataset]) == 0
    assert_same_rows(
        Dashboard(spark, str(tmp_path)).insights(),
        collect_rows(Dashboard(spark, str(finished)).insights()),
    )


def test_rederives_rules_from_saved_itemsets_at_new_confidence(spark, finished):
    assert cli.main(["rules", str(finished), "0.1"]) == 0
    confidences = [
        rule.confidence
        for rule in spark.read.parquet(
            str(finished / "rederived_rules.parquet")
        ).collect()
    ]
    assert min(confidences) == 2 / 7
    assert sum(confidence >= 0.3 for confidence in confidences) == len(
        read_report(finished / results.RULE_REPORT)
    )


def test_load_model_rejects_stale_rules(spark, finished, tmp_path):
    itemsets, rules = ResultsFolder(spark, str(finished)).load_model()
    folder = ResultsFolder(spark, str(tmp_path))
    folder.save_model(itemsets, rules)
    folder.save_itemsets(itemsets)
    with pytest.raises(MissingResultsError, match="older than the itemsets"):
        folder.load_model()


def test_overview_falls_back_to_summary_when_dataset_is_missing(
    spark, dataset, finished
):
    dashboard = Dashboard(spark, str(finished))
    assert dashboard.overview(dataset).first()[:4] == (11, 4, 10, 4)
    assert dashboard.overview(f"{dataset}.gone").first()[:4] == (10, 4, 10, 4)


def test_search_matches_full_product_names_only(spark, finished):
    dashboard = Dashboard(spark, str(finished))
    caption = "Bread, Jam → Butter (support=0.200, confidence=1.000, lift=1.667)"
    assert dashboard.search("Jam").first().caption == caption
    assert dashboard.search("Ja").isEmpty()


@pytest.mark.parametrize("panel", cli.PANELS)
def test_every_panel_shows_rows(dataset, finished, capsys, panel):
    assert (
        cli.main(
            [
                "show",
                str(finished),
                panel,
                "--catalog",
                dataset,
                "--product",
                "Jam",
                "--min-lift",
                "1.1",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("\n|") > 1


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("mine {dataset} {empty} --min-support 0", "min_support is 0.0"),
        ("mine {empty}/sales.csv {empty}", "there is no dataset"),
        ("mine-exports {empty}/exports {empty}", "there is no folder"),
        ("insights {empty} {dataset}", "frequent_itemsets.csv, "),
        ("rules {empty} 0.1", "model/itemsets; run the analysis first"),
        ("show {empty} overview", "association_rules.csv; run the analysis first"),
        ("show {finished} search", "needs --product"),
        ("query cleaning_funnel {empty} --min-support 0.5", "takes no thresholds"),
    ],
)
def test_user_errors_print_message_and_return_exit_code_1(
    dataset, finished, tmp_path, capsys, arguments, message
):
    assert (
        cli.main(
            arguments.format(dataset=dataset, finished=finished, empty=tmp_path).split()
        )
        == 1
    )
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("prepare", "baskets.parquet"),
        ("mine", "model/rules"),
        ("mine-exports", "refused_files.csv"),
    ],
)
def test_individual_steps_write_output(
    spark, dataset, tmp_path, capsys, command, output
):
    assert cli.main([command, str(Path(dataset).parent), str(tmp_path)]) == 0
    assert (tmp_path / output / "_SUCCESS").exists()
    assert "Butter" in capsys.readouterr().out


def test_queries_are_listed_and_saved_by_name(spark, shop_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        cli.main(
            [
                "query",
                "frequent_itemsets",
                shop_dir,
                "--min-support",
                "0.1",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    supports = [
        row.support
        for row in spark.read.parquet(
            str(tmp_path / "frequent_itemsets.parquet")
        ).collect()
    ]
    assert 0.1 <= min(supports) < 0.11
