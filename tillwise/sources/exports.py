"""Parse and validate CSV exports from shops, where each file has its own header.

Spark's CSV reader applies one schema to all files in a directory. This module parses each record against its own
file's header, using only column expressions. A malformed file or value never fails the job.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from tillwise.errors import InputError
from tillwise.functions import csv_text
from tillwise.functions.sets import format_itemset
from tillwise.scratch import (
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
    spool,
    new_scratch_path,
)
from tillwise.sources import files
from tillwise.sources.purchases import LINE_COLUMNS

USABLE = "ok"
VERDICT_COLUMNS = ("status", "data_rows", "missing_columns")

LARGE_FILE_BYTES = 4 * 1024 * 1024

# Target file size when compacting deliveries that share a header.
UNPACKED_FILE_BYTES = 16 * 1024 * 1024

_FIRST_RECORD = r"\A(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)"
_READERS = {
    "timestamp": csv_text.plain_time,
    "quantity": csv_text.plain_decimal,
    "price": csv_text.plain_decimal,
}


@dataclass(frozen=True)
class ExportFolder:
    """Typed lines from a directory's valid files, plus per-file validation results (``path``, ``VERDICT_COLUMNS``)."""

    lines: DataFrame
    verdicts: DataFrame


def validate_exports(exports: DataFrame) -> DataFrame:
    """Validate the file held in each row's ``content`` and add the ``VERDICT_COLUMNS``.

    ``status`` is the first match among not_found, empty, no_rows, missing_columns and ok.
    """
    return (
        _with_records(exports)
        .withColumns(
            _build_validation_columns(
                format_itemset(_find_missing_columns(col("_header"))),
                array_size("_records"),
            )
        )
        .drop("_records", "_header")
    )


def parse_export_lines(
    exports: DataFrame, largest_bytes: int | None = None
) -> DataFrame:
    """Parse each record of the valid files into ``file_id``, a 1-based ``record_number`` and the purchase columns.

    Args:
        largest_bytes: the size of the largest file. If it exceeds ``LARGE_FILE_BYTES``, records from large files
            are repartitioned across all tasks before parsing. Records from other files are never shuffled.
    """
    records = _explode_data_records(exports)
    if (largest_bytes or 0) > LARGE_FILE_BYTES:
        is_large = octet_length("content") > LARGE_FILE_BYTES
        parallelism = exports.sparkSession.sparkContext.defaultParallelism
        large_file_records = _explode_data_records(
            exports.filter(is_large)
        ).repartition(parallelism, "record_number")
        records = _explode_data_records(exports.filter(~is_large)).unionByName(
            large_file_records
        )
    return _map_fields_to_columns(records, "file_id", "record_number")


def refused(validation_results: DataFrame) -> DataFrame:
    """Return the validation results of the rejected files."""
    return validation_results.filter(col("status") != USABLE).drop("content")


def stage_exports(exports: DataFrame) -> str:
    """Write every delivery's ``content``, valid or not, as CSV to a new scratch directory and return its path.

    Creating, listing and opening a small file costs far more than reading it, so deliveries with the same first
    line are concatenated, each intact, into larger files partitioned by ``header=<digest of that line>``.
    """
    path = new_scratch_path(exports.sparkSession, "unpacked-exports")
    parallelism = exports.sparkSession.sparkContext.defaultParallelism
    keyed_exports = _with_header_digest(exports.select("file_id", "content").dropna())
    file_counts = keyed_exports.groupBy("header").agg(
        (F.sum(octet_length("content")) / UNPACKED_FILE_BYTES).alias("files")
    )
    file_counts, metrics = materialize_with_metrics(
        file_counts, files=coalesce(F.sum("files"), lit(0.0))
    )
    salt = pmod(xxhash64("file_id"), ceil("files"))
    staged = keyed_exports.join(
        prepare_lookup_table(file_counts.filter(col("files") > 1)), "header", "left"
    )
    # Set the partition count explicitly, or AQE would coalesce all the small files into one task.
    staged = staged.repartition(
        max(parallelism, math.ceil(metrics["files"])), "header", salt
    )
    staged.select("header", "content").write.partitionBy("header").text(path)
    return path


def match_results_to_deliveries(
    results: DataFrame, deliveries: DataFrame | None
) -> DataFrame:
    """Add ``file_id`` and ``file_name`` to validation results. Unmatched files keep their name and get a null id.

    Args:
        deliveries: ``file_id``, ``file_name`` and ``content`` of the deliveries expected in the staging directory.
            Each is validated using its header's result and its own record count, and gets the ``path`` of that
            header's partition. A delivery with no staged file is marked not_found.
    """
    basename = url_decode(
        replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    results = results.withColumns(
        {"file_id": lit(None).cast("long"), "file_name": basename}
    )
    if deliveries is None:
        return results
    results = spool(
        results.withColumn("header", regexp_extract("path", r"/header=(\w+)/[^/]+$", 1))
    )
    headers = results.groupBy("header").agg(
        F.min(regexp_replace("path", "/[^/]+$", "")).alias("path"),
        F.min("missing_columns").alias("missing_columns"),
    )
    num_records = array_size(csv_text.records(concat("content", lit("\n"))))
    delivery_stats = spool(
        _with_header_digest(deliveries).select(
            "file_id", "file_name", "header", num_records.alias("_count")
        )
    )
    validation_columns = _build_validation_columns(
        col("missing_columns"), when(isnotnull("path"), col("_count"))
    )
    delivery_results = (
        delivery_stats.join(headers, "header", "left")
        .withColumns(validation_columns)
        .drop("_count")
    )
    return delivery_results.unionByName(
        results.join(delivery_stats.select("header").distinct(), "header", "anti")
    ).drop("header")


def read_folder(spark: SparkSession, folder: str) -> ExportFolder:
    """Read all files under ``folder``, parsing each against its own header.

    Files are read line by line, so a file of any size can be split across tasks. The first scan finds each
    file's header, and the second joins the records to it. Repeated header rows are skipped.

    Raises:
        InputError: if the directory does not exist.
    """
    if not files.has_glob_match(spark, folder):
        raise InputError(f"there is no folder of exports at {folder}")
    text_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    records = text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("_block"),
        regexp_replace("value", r"\r\z", "").alias("_record"),
    ).filter(col("_record") != "")
    first_record = F.min(struct("_block", "_line", "_record"))["_record"]
    headers = materialize(
        records.withColumn("_line", monotonically_increasing_id())
        .groupBy("path")
        .agg(first_record.alias("_header_line"), count("*").alias("_count"))
        .withColumn("_header", csv_text.split_fields(col("_header_line")))
    )
    layouts = headers.filter(size(_find_missing_columns(col("_header"))) == 0).select(
        "path", "_header_line", _layout(col("_header")).alias("_layout")
    )
    data_records = records.join(prepare_lookup_table(layouts), "path").filter(
        col("_record") != col("_header_line")
    )

    # Files with no records appear only in the listing. Normalize its empty-host URIs to match the scanned paths.
    input_files = files.list_input_files(text_df).withColumn(
        "path", replace("path", lit(":///"), lit(":/"))
    )
    validation_results = input_files.join(headers, "path", "full").withColumns(
        _build_validation_columns(
            format_itemset(_find_missing_columns(col("_header"))),
            coalesce("_count", lit(0)),
        )
    )
    return ExportFolder(
        _map_fields_to_columns(data_records),
        validation_results.select("path", *VERDICT_COLUMNS),
    )


def _with_header_digest(exports: DataFrame) -> DataFrame:
    """Add ``header``, a digest of the first record. Strip any leading BOM, as it is only skipped at a file's start."""
    content = col("content")
    without_bom = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    digest = sha2(regexp_extract(content, _FIRST_RECORD, 1), 256).substr(1, 32)
    return exports.withColumn("content", without_bom).withColumn("header", digest)


def _with_records(exports: DataFrame) -> DataFrame:
    with_records = exports.withColumn("_records", csv_text.records("content"))
    return with_records.withColumn("_header", csv_text.split_fields(get("_records", 0)))


def _explode_data_records(exports: DataFrame) -> DataFrame:
    data_records = when(
        size(_find_missing_columns(col("_header"))) == 0,
        F.slice("_records", 2, size("_records")),
    )
    return (
        _with_records(exports)
        .select(
            "file_id",
            _layout(col("_header")).alias("_layout"),
            data_records.alias("_data"),
        )
        # Use posexplode_outer so Spark does not infer a size filter that would split every file a second time.
        .select(
            "file_id", "_layout", posexplode_outer("_data").alias("_index", "_record")
        )
        .filter(col("_record").isNotNull())
        .withColumn("record_number", col("_index").cast("long") + 1)
    )


def _find_missing_columns(header: Column) -> Column:
    return array_except(lit(list(LINE_COLUMNS)), header)


def _layout(header: Column) -> Column:
    """Return the 0-based index of each purchase column's first occurrence in the header."""
    return array(
        *((array_position(header, name) - 1).cast("int") for name in LINE_COLUMNS)
    )


def _build_validation_columns(
    missing_columns: Column, num_records: Column
) -> dict[str, Column]:
    status = (
        when(num_records.isNull(), "not_found")
        .when(num_records == 0, "empty")
        .when(num_records == 1, "no_rows")
        .when(missing_columns != "", "missing_columns")
        .otherwise(USABLE)
    )
    return {
        "status": status,
        "data_rows": greatest(num_records - 1, lit(0)).cast("long"),
        "missing_columns": missing_columns,
    }


def _map_fields_to_columns(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    def parse_field(index: int, name: str) -> Column:
        field = nullif(get("_fields", get("_layout", index)), lit(""))
        return (_READERS[name](field) if name in _READERS else field).alias(name)

    with_fields = records.withColumn("_fields", csv_text.split_fields(col("_record")))
    return with_fields.select(
        *passthrough_columns,
        *(parse_field(index, name) for index, name in enumerate(LINE_COLUMNS)),
    )
