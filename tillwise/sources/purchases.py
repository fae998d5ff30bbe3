"""Read purchase datasets and product catalogs from CSV or Parquet, failing fast on invalid input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, mode
from pyspark.sql.types import IntegerType, StructField, TimestampType

from tillwise.errors import InputError
from tillwise.functions.utc import parse_timestamp
from tillwise.sources import files
from tillwise.sources.csv_files import csv_reader

# Required columns for every purchase dataset and shop export.
LINE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "timestamp",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "price",
)


def read_purchases(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read raw purchase lines from a file, a directory or a glob pattern.

    Columns are resolved by name and extra columns are ignored. Schema inference is disabled because it would cost
    a pass over the data and turn ids like ``0012`` into numbers. Unparseable numbers and timestamps become null.

    Args:
        multiline: allow line breaks inside quoted CSV fields. Each file is then read by a single task.

    Raises:
        InputError: if the dataset is missing, is empty, lacks a required column or has no rows.
    """
    raw_df = _read_raw(spark, path, LINE_COLUMNS, multiline)
    if raw_df.isEmpty():
        raise InputError(f"the dataset at {path} has no rows")
    return raw_df.select(
        *(_cast_field(raw_df.schema[name]).alias(name) for name in LINE_COLUMNS)
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read ``product_name`` and ``category`` from CSV or Parquet.

    Products are deduplicated by name, keeping the most frequent category, so purchase lines can serve as a catalog.

    Raises:
        InputError: if the catalog is missing, is empty or lacks either column.
    """
    return build_product_catalog(
        _read_raw(spark, path, ["product_name", "category"], multiline=False)
    )


def build_product_catalog(products: DataFrame) -> DataFrame:
    """Return the most frequent ``category`` for each ``product_name``, breaking ties by the smallest value."""
    return products.groupBy("product_name").agg(
        mode("category", deterministic=True).alias("category")
    )


def _read_raw(
    spark: SparkSession, path: str, required_columns: Sequence[str], multiline: bool
) -> DataFrame:
    if not files.has_glob_match(spark, path):
        raise InputError(f"there is no dataset at {path}")
    file_name = files.first_data_file(spark, path)
    if file_name is None:
        raise InputError(f"the dataset at {path} is empty")
    is_parquet = any(
        name.endswith(".parquet") for name in (file_name, path.rstrip("/"))
    )
    raw_df = (
        spark.read.parquet(path)
        if is_parquet
        else csv_reader(spark, multiline).load(path)
    )
    if not raw_df.columns:
        raise InputError(f"the dataset at {path} is empty")
    missing_columns = [name for name in required_columns if name not in raw_df.columns]
    if missing_columns:
        raise InputError(
            f"the dataset at {path} lacks the required columns {', '.join(missing_columns)}"
        )
    return raw_df


def _cast_field(field: StructField) -> Column:
    column = col(field.name)
    if field.name == "timestamp":
        return (
            column
            if field.dataType == TimestampType()
            else parse_timestamp(column.cast("string"))
        )
    if field.name == "quantity" and field.dataType == IntegerType():
        return column
    return column.try_cast(
        "double" if field.name in ("quantity", "price") else "string"
    )
