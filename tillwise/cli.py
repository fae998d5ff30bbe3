"""CLI with one subcommand per job. Spark configuration comes from ``spark-submit`` or its defaults file."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import SettingError, TillwiseError
from tillwise.functions.measures import by_lift_and_confidence
from tillwise.jobs import analysis
from tillwise.jobs.dashboard import Dashboard
from tillwise.jobs.scaling import DEFAULT_PERCENTS, run_scaling_benchmark
from tillwise.jobs.shop_exports import mine_export_folder
from tillwise.operators.browsing import ITEMSET_SORT_COLUMNS
from tillwise.operators.frames import top_n
from tillwise.operators.mining import ALGORITHMS, DEFAULT_ALGORITHM
from tillwise.plans.inputs import format_ranked_rules
from tillwise.plans.registry import QUERIES
from tillwise.scratch import remove_spools
from tillwise.session import build_session
from tillwise.sources.purchases import read_catalog, read_purchases
from tillwise.sources.tables import save_table
from tillwise.thresholds import DEFAULT_THRESHOLDS, SLICE_THRESHOLDS, Thresholds

PANELS = [name for name in vars(Dashboard) if not name.startswith("_")]

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print the first rows of its result, and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session() if owns_session else SparkSession.active()
    try:
        options.command(spark, options).show(options.rows, truncate=False)
    except TillwiseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        if owns_session:
            remove_spools(spark)
            spark.stop()
    return 0


def _run_analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the full pipeline on a raw dataset and save the itemsets, rules, insights, summary and run log."""
    thresholds = _thresholds(options)
    catalog_df = options.catalog and read_catalog(spark, options.catalog)
    summary_df = analysis.run_analysis(
        spark,
        options.dataset,
        options.results,
        thresholds,
        catalog_df,
        options.algorithm,
        options.multiline,
    )
    return summary_df.select("results.*", "rule_quality.*")


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate and clean a dataset, and save one basket per transaction."""
    prepared = analysis.prepare_dataset(spark, options.dataset, options.multiline)
    return save_table(prepared.baskets, options.results, "baskets")


def _mine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Mine and save a dataset's itemsets and rules, and show the rules with the highest lift."""
    settings = (_thresholds(options), options.algorithm, options.multiline)
    return _get_top_rules(
        analysis.mine_dataset(spark, options.dataset, options.results, *settings).rules,
        options.rows,
    )


def _run_mine_exports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Mine a folder of shop exports, parsing each with its own header, and report the rejected files."""
    patterns = mine_export_folder(
        spark, options.exports, options.results, _thresholds(options)
    )
    return _get_top_rules(patterns.rules, options.rows)


def _rules(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Derive and save rules at a new confidence threshold, using only the saved itemsets."""
    rules_df = analysis.rederive_rules(spark, options.results, options.confidence)
    return _get_top_rules(
        save_table(rules_df, options.results, "rederived_rules"), options.rows
    )


def _run_insights(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the insight table from saved itemsets and rules."""
    return analysis.publish_insights(
        spark, options.results, read_catalog(spark, options.catalog)
    )


def _run_scaling(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Benchmark cleaning and mining on increasingly large subsets of a dataset."""
    thresholds = _thresholds(options, SLICE_THRESHOLDS)
    lines_df = read_purchases(spark, options.dataset, options.multiline)
    return run_scaling_benchmark(
        lines_df, options.results, options.percents, thresholds, options.transactions
    )


def _run_show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show one dashboard panel from saved results."""
    panel = getattr(Dashboard(spark, options.results), options.panel)
    option_values = vars(options) | {
        "catalog": options.catalog and read_catalog(spark, options.catalog)
    }
    kwargs = {}
    for name, parameter in inspect.signature(panel).parameters.items():
        if option_values[name] is not None:
            kwargs[name] = option_values[name]
        elif parameter.default is parameter.empty:
            raise SettingError(f"the panel {options.panel} needs --{name}")
    return panel(**kwargs)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a data folder."""
    query, kwargs = QUERIES[options.name], {}
    parameters = inspect.signature(query).parameters
    if "thresholds" in parameters:
        kwargs["thresholds"] = _thresholds(options, parameters["thresholds"].default)
    elif _get_threshold_overrides(options):
        raise SettingError(f"the query {options.name} takes no thresholds")
    if options.output is None:
        return query(spark, options.data_dir, **kwargs)
    if "output_dir" in parameters:
        kwargs["output_dir"] = f"{options.output}/{options.name}"
    return save_table(
        query(spark, options.data_dir, **kwargs), options.output, options.name
    )


def _get_top_rules(rules_df: DataFrame, limit: int) -> DataFrame:
    return format_ranked_rules(top_n(rules_df, limit, by_lift_and_confidence()))


def _get_threshold_overrides(options: argparse.Namespace) -> dict[str, float]:
    return {
        name: vars(options)[name]
        for name in vars(DEFAULT_THRESHOLDS)
        if vars(options)[name] is not None
    }


def _thresholds(
    options: argparse.Namespace, defaults: Thresholds = DEFAULT_THRESHOLDS
) -> Thresholds:
    return replace(defaults, **_get_threshold_overrides(options))


_ARGUMENTS = {
    "dataset": {
        "help": "purchase lines: a CSV or Parquet file, folder or glob pattern"
    },
    "exports": {"help": "a folder of CSV files"},
    "results": {"help": "the results folder"},
    "catalog": {
        "help": "CSV or Parquet with product_name and category; the dataset itself will do"
    },
    "confidence": {"type": float, "help": "the lowest confidence of a rule"},
    "data_dir": {"help": "a folder of <table>.parquet"},
    "panel": {"choices": PANELS},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of those that 'list' prints",
    },
    "--min-support": {
        "type": float,
        "help": "share of the baskets that must hold a set",
    },
    "--min-confidence": {
        "type": float,
        "help": "share of a rule's baskets that must hold its consequent",
    },
    "--min-freq": {"type": int, "help": "number of baskets that must hold a set"},
    "--min-lift": {"type": float},
    "--algorithm": {"choices": ALGORITHMS, "default": DEFAULT_ALGORITHM},
    "--catalog": {"help": "CSV or Parquet with product_name and category"},
    "--dataset": {"help": "the raw dataset, for the overview's raw counts"},
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quoted CSV fields",
    },
    "--percents": {
        "type": float,
        "nargs": "+",
        "default": DEFAULT_PERCENTS,
        "help": "sizes as shares",
    },
    "--transactions": {
        "type": int,
        "nargs": "+",
        "help": "sizes as numbers of transactions",
    },
    "--product": {"help": "the product to search for"},
    "--sort-by": {"choices": ITEMSET_SORT_COLUMNS},
    "--types": {"nargs": "+", "help": "the insight types to keep"},
    "--limit": {"type": int, "help": "the length of a ranked panel"},
    "--output": {
        "help": "a folder for the whole result, and for all that the query saves"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
}

_MINING_OPTIONS = "--min-support --min-confidence --min-freq"
_FILTER_OPTIONS = "--min-support --min-confidence --min-lift --product --types"

_COMMANDS: dict[str, tuple[Command, str]] = {
    "analyse": (
        _run_analyse,
        f"dataset results {_MINING_OPTIONS} --algorithm --catalog --multiline",
    ),
    "prepare": (_run_prepare, "dataset results --multiline"),
    "mine": (_mine, f"dataset results {_MINING_OPTIONS} --algorithm --multiline"),
    "mine-exports": (_run_mine_exports, f"exports results {_MINING_OPTIONS}"),
    "rules": (_rules, "results confidence"),
    "insights": (_run_insights, "results catalog"),
    "scaling": (
        _run_scaling,
        f"dataset results {_MINING_OPTIONS} --percents --transactions --multiline",
    ),
    "show": (
        _run_show,
        f"results panel {_FILTER_OPTIONS} --sort-by --limit --catalog --dataset --multiline",
    ),
    "query": (_run_query, f"name data_dir {_MINING_OPTIONS} --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Market-basket analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in [*arguments.split(), "--rows"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
