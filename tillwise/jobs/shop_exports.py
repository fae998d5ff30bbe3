"""Ingest and mine shop CSV exports. Invalid files are reported and skipped without failing the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, substring_index

from tillwise.jobs.analysis import mine_and_save
from tillwise.operators.cleaning import prepare
from tillwise.operators.contrasts import mine_rules_by_shop
from tillwise.operators.mining import Patterns
from tillwise.scratch import prepare_lookup_table, materialize_with_metrics
from tillwise.sources import exports
from tillwise.sources.csv_files import write_csv
from tillwise.sources.results import REFUSED_FILES_REPORT, ResultsFolder
from tillwise.sources.tables import save_table
from tillwise.thresholds import DEFAULT_THRESHOLDS, SLICE_THRESHOLDS, Thresholds


def load_exports(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Write the parsed lines of all valid deliveries and the rejected files report, overwriting any previous load.

    Returns:
        The written line table.
    """
    return save_table(
        _validate_and_parse_deliveries(deliveries, output_dir), output_dir, "lines"
    )


def compare_shops(
    deliveries: DataFrame, output_dir: str, thresholds: Thresholds = SLICE_THRESHOLDS
) -> DataFrame:
    """Write and return each shop's rules compared with all other shops. Also writes the rejected files report.

    The shop is the prefix of ``file_name`` before the first underscore.
    """
    shop_lookup = prepare_lookup_table(
        deliveries.select("file_id", substring_index("file_name", "_", 1).alias("shop"))
    )
    rules = mine_rules_by_shop(
        _validate_and_parse_deliveries(deliveries, output_dir).join(
            shop_lookup, "file_id"
        ),
        thresholds,
    )
    return save_table(
        rules.hint("rebalance", "shop").sortWithinPartitions("shop"),
        output_dir,
        "shop_rules",
    )


def mine_export_folder(
    spark: SparkSession,
    export_dir: str,
    results_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    deliveries: DataFrame | None = None,
) -> Patterns:
    """Mine all valid files in a folder as one dataset, so a transaction can span multiple files.

    Saves the rejected files report, itemsets, rules, cleaning statistics and summary to ``results_dir``.

    Args:
        deliveries: the deliveries unpacked into the folder, used to report rejections under the original file name.

    Raises:
        InputError: if the folder does not exist.
    """
    export_data = exports.read_folder(spark, export_dir)
    results_folder = ResultsFolder(spark, results_dir)
    results_folder.write(
        REFUSED_FILES_REPORT,
        exports.refused(
            exports.match_results_to_deliveries(export_data.verdicts, deliveries)
        ),
    )
    return mine_and_save(
        prepare(export_data.lines, allow_empty=True), results_folder, thresholds
    )


def _validate_and_parse_deliveries(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Write the rejected files report and return the parsed lines of the valid deliveries."""
    validation_results = (
        exports.validate_exports(deliveries)
        .withColumn("bytes", octet_length("content"))
        .drop("content")
    )
    validation_results, size_metrics = materialize_with_metrics(
        validation_results, largest=F.max("bytes")
    )
    write_csv(exports.refused(validation_results), output_dir, REFUSED_FILES_REPORT)
    return exports.parse_export_lines(deliveries, size_metrics["largest"])
