"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.sources.tables import inline_table, table_path

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "size",
    "copies",
    "found",
    "spans",
    "edits",
    "names",
    "kind",
    "tokens",
    "count",
    "a.b",
)


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfgklmnpaeiouäé", k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return inline_table(spark, DOCS_SCHEMA, enumerate(texts))


def with_conflicting_columns(
    df: DataFrame, names: Sequence[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    """Append a literal column for each name, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def records(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a table in ``data_dir`` as dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_by_id(df: DataFrame, column: str, id_col: str = "doc_id") -> dict:
    """Collect a column's values into a dict keyed by ``id_col``."""
    return dict(df.select(id_col, column).collect())
