"""Schemas and I/O helpers for the tables in a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LINE_SCHEMA = (
    "transaction_id string, customer_id string, timestamp timestamp, product_id string, "
    "product_name string, category string, quantity int, price double"
)

SCHEMAS = {
    "purchase_lines": _LINE_SCHEMA,
    "line_feed": f"delivery_id bigint, arrived_at timestamp, {_LINE_SCHEMA}",
    "export_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "checkout_carts": "cart_id bigint, customer_id string, requested_at timestamp, products array<string>",
    "rule_lookups": (
        "request_id bigint, requested_at timestamp, product_name string, "
        "min_support double, min_confidence double, min_lift double"
    ),
    "product_catalog": "product_name string, product_id string, category string, base_price double",
    "planned_bundles": "bundle_id bigint, products array<string>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def save_table(
    df: DataFrame, data_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the named table in ``data_dir``, overwriting any existing data, and read it back."""
    path = table_path(data_dir, name)
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def inline_table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame, such as settings or timings, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
