"""Read and write CSV files with headers that other tools can open and that round-trip losslessly through Spark."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# By default Spark reads "" as null. With a Unicode noncharacter as the marker, only unquoted empty fields become null.
_UNUSED_NULL_MARKER = "\uffff"

# Multiline CSV files cannot be split across tasks, so limit the number of rows per file.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Write ``df`` to ``<output_dir>/<name>.csv``, overwriting any existing output, and return that path.

    The path is a directory of CSV part files whose names sort in row order.
    """
    path = f"{output_dir}/{name.removesuffix('.csv')}.csv"
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )
    return path


def csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    """Return a reader for the ``write_csv`` dialect that fails on a header mismatch instead of misaligning columns."""
    return spark.read.format("csv").options(
        **_CSV_OPTIONS,
        nullValue=_UNUSED_NULL_MARKER,
        multiLine=multiline,
        enforceSchema=False,
    )
