"""Column helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    translate,
    unhex,
)

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A kernel's intermediate arrays use tens of bytes per byte of text, so Spark's 64 MB default is too large.
MAX_BATCH_BYTES = 2 << 20

_KEY_BYTES = 16

Kernel = Callable[[pa.Array], pa.Array]


def text_key(text: Column | str) -> Column:
    """Return a 128-bit content hash of the text. It is the join key for results, so IDs may be null or duplicated."""
    return substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, _KEY_BYTES)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def make_batch_udf(kernel: Kernel, return_type: str) -> Callable[[Column], Column]:
    """Create a UDF that applies ``kernel`` to Arrow arrays of bounded size."""
    return make_stateful_udf(lambda: kernel, return_type)


def make_stateful_udf(
    kernel_factory: Callable[[], Kernel], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF like ``make_batch_udf``, but with one kernel per task that can keep state across batches."""
    _set_default_batch_limit(SparkSession.active())

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(kernel_factory(), batches)

    return process_batches


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to ``df`` in Arrow record batches of bounded size and return the resulting rows."""
    _set_default_batch_limit(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel(batch)

    return df.mapInArrow(process_partition, schema)


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)
