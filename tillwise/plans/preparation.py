"""Queries that validate, ingest and clean raw purchase data."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.sets import set_size
from tillwise.jobs.analysis import prepare_dataset
from tillwise.jobs.shop_exports import load_exports
from tillwise.operators.categories import build_product_dimension
from tillwise.operators.cleaning import (
    deduplicated_lines,
    compute_funnel,
    get_invalid_lines,
)
from tillwise.operators.conflicts import (
    find_conflicting_receipts,
    master_names,
    find_name_variants,
    apply_master_names,
)
from tillwise.operators.frames import repartition_small_scan
from tillwise.plans.inputs import load_catalog, load_lines
from tillwise.scratch import new_scratch_path
from tillwise.sources import exports
from tillwise.sources.tables import read_table, save_table, table_path


def prepare_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean the purchases, log row counts after each check, and return one basket per transaction."""
    prepared = prepare_dataset(spark, table_path(data_dir, "purchase_lines"))
    return prepared.baskets.withColumn("num_items", set_size("items"))


def clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean line table: valid lines, deduplicated by transaction ID and product ID."""
    output_path = output_dir or new_scratch_path(spark, "cleaning")
    return save_table(
        deduplicated_lines(load_lines(spark, data_dir)), output_path, "clean_lines"
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines, partitioned by the first validation check they fail."""
    output_path = output_dir or new_scratch_path(spark, "cleaning")
    return save_table(
        get_invalid_lines(load_lines(spark, data_dir)),
        output_path,
        "quarantine",
        partition_by="reason",
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines passing each check and the remaining transactions and products, in a single scan."""
    return compute_funnel(load_lines(spark, data_dir))


def product_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dimension table of products sold, flagging missing catalog entries and category mismatches."""
    output_path = output_dir or new_scratch_path(spark, "cleaning")
    return save_table(
        build_product_dimension(
            load_lines(spark, data_dir), load_catalog(spark, data_dir)
        ),
        output_path,
        "products",
    )


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List name variants that share a product ID, since they split that product's support."""
    return find_name_variants(load_lines(spark, data_dir))


def product_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mapping from name variants to master names, and the valid lines relabelled with it for mining."""
    output_path = output_dir or new_scratch_path(spark, "cleaning")
    lines = load_lines(spark, data_dir)
    name_mapping = save_table(master_names(lines), output_path, "master_names")
    save_table(apply_master_names(lines, name_mapping), output_path, "relabelled_lines")
    return name_mapping


def receipt_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List receipts with conflicting customers or timestamps, which suggest a reused transaction ID."""
    return find_conflicting_receipts(load_lines(spark, data_dir))


def csv_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each export file, with the reason for any rejection."""
    validation_results = exports.validate_exports(
        read_table(spark, data_dir, "export_files")
    )
    return validation_results.select("file_id", "file_name", *exports.VERDICT_COLUMNS)


def csv_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw records from all valid export files into one typed table, and list the rejected files."""
    export_files = repartition_small_scan(
        read_table(spark, data_dir, "export_files"), "file_id"
    )
    return load_exports(export_files, output_dir or new_scratch_path(spark, "exports"))
