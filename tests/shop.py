"""Builders for small test datasets. All names, IDs and data quality issues are synthetic."""

import csv
import datetime as dt
import io
import math
import random
from collections import namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.purchases import LINE_COLUMNS
from tillwise.sources.tables import SCHEMAS, inline_table

NEW_YEAR = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

Line = namedtuple("Line", LINE_COLUMNS)
Delivery = namedtuple("Delivery", ("delivery_id", "arrived_at", *LINE_COLUMNS))

# Products that tend to be bought together. Some names differ only in case, padding or Unicode form.
CO_PURCHASE_GROUPS = (
    ("Bread", "Butter", "Jam", "bread"),
    ("Salt, Pepper", "Salt", 'Oil "Extra"', " Bread"),
    ("Caf\u00e9", "Cafe\u0301", "Milk", "Milk "),
    ("\t", "\U0001f34e", "\uff21pple", "Back\\slash", "Two\nlines"),
)
PRODUCT_NAMES = [name for group in CO_PURCHASE_GROUPS for name in group] + [
    f"Rare {i}" for i in range(25)
]

DIRTY_VALUES = {
    "transaction_id": (None, "", "  ", " T1"),
    "customer_id": (None, "", "C2"),
    "timestamp": (None, NEW_YEAR + dt.timedelta(days=273)),
    "product_id": (None, None, "P0", "P0-B"),
    "product_name": (None, "", " ", "Jam"),
    "category": (None, "PANTRY"),
    "quantity": (None, 0, -2, 40),
    "price": (None, 0.0, -1.5, math.nan),
}


def make_line(
    transaction_id: str | None, product_name: str | None, **overrides: object
) -> Line:
    """Build a valid purchase line with the product name as its product ID, then apply ``overrides``."""
    return Line(
        transaction_id, "C1", NEW_YEAR, product_name, product_name, "Pantry", 1, 2.0
    )._replace(**overrides)


def make_lines_df(spark: SparkSession, lines: Iterable[Line]) -> DataFrame:
    """Create a DataFrame of purchase lines."""
    return inline_table(spark, SCHEMAS["purchase_lines"], lines)


def baskets_to_lines(baskets: Iterable[Iterable[str]], prefix: str = "T") -> list[Line]:
    """Flatten baskets into purchase lines, with one transaction per basket."""
    return [
        make_line(f"{prefix}{i}", name)
        for i, basket in enumerate(baskets)
        for name in basket
    ]


def make_baskets_df(spark: SparkSession, baskets: Iterable[Iterable[str]]) -> DataFrame:
    """Create a DataFrame of baskets with sorted, deduplicated items."""
    rows = [(f"T{i}", sorted(set(basket))) for i, basket in enumerate(baskets)]
    return inline_table(spark, "transaction_id string, items array<string>", rows)


def random_lines(
    seed: int,
    num_transactions: int = 400,
    first: int = 0,
    days: range = range(240, 304),
) -> list[Line]:
    """Generate dirty purchase lines with duplicates, skewed so one customer has about a third of the transactions."""
    rng, lines = random.Random(seed), []
    for i in range(first, first + num_transactions):
        sold_at = NEW_YEAR + dt.timedelta(
            days=rng.choice(days), minutes=30 * rng.randrange(48)
        )
        customer_id = "C0" if rng.random() < 1 / 3 else f"C{rng.randrange(1, 90)}"
        for name in [
            name for name in rng.choice(CO_PURCHASE_GROUPS) if rng.random() < 0.6
        ] + rng.sample(PRODUCT_NAMES, rng.randrange(3)):
            product_idx = PRODUCT_NAMES.index(name)
            quantity = rng.randint(1, 3)
            price = 1 + product_idx / 7
            line = Line(
                f"T{i}",
                customer_id,
                sold_at,
                f"P{product_idx}",
                name,
                "Pantry",
                quantity,
                price,
            )
            dirty_fields = {
                column: rng.choice(values)
                for column, values in DIRTY_VALUES.items()
                if rng.random() < 0.02
            }
            lines += [line._replace(**dirty_fields), line, line._replace(price=9.25)][
                : rng.choice((1, 1, 1, 1, 2, 3))
            ]
    return lines


def to_feed(lines: Sequence[Line], seed: int = 0) -> list[Delivery]:
    """Convert lines to feed deliveries in random order, with ties in the arrival timestamps."""
    shuffled = random.Random(seed).sample(lines, len(lines))
    start = NEW_YEAR + dt.timedelta(days=366)
    return [
        Delivery(n, start + dt.timedelta(minutes=20 * (n // 3)), *line)
        for n, line in enumerate(shuffled)
    ]


def to_csv(
    lines: Iterable[Line], columns: Sequence[str] = LINE_COLUMNS, newline: str = "\n"
) -> str:
    """Serialize lines to CSV with a header. Unknown columns are empty, and newlines in product names become spaces."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=newline)
    writer.writerow(columns)
    for line in lines:
        name = line.product_name
        timestamp = line.timestamp
        line = line._replace(
            product_name=name and name.replace("\n", " "),
            timestamp=timestamp and f"{timestamp:%F %T}",
        )
        writer.writerow(getattr(line, column, None) for column in columns)
    return buffer.getvalue()


def make_shop_tables() -> dict[str, list[tuple]]:
    """Build the rows of every table in a data directory, keyed by table name."""
    rng = random.Random(5)
    export_lines = random_lines(3, 300)
    file_contents = [
        to_csv(export_lines[:500])
        + 'T1,C1\n\nT2,C2,2025-02-30 10:00:00,P1,Butter,Pantry,two,"3,49",surplus',
        to_csv(export_lines[500:], ("note", *reversed(LINE_COLUMNS), "price"), "\r\n"),
        to_csv(export_lines[:20]),
        to_csv(export_lines[:20]),
        to_csv(export_lines[:9], ("Transaction_ID", *LINE_COLUMNS[1:-1])),
        to_csv([]),
        "\n\r\n",
        "",
        None,
    ]
    product_lists = [
        None,
        [],
        [None],
        ["", " "],
        ["Bread", "Bread", None],
        ["Unheard of", "Jam"],
    ]
    product_lists += [
        rng.choices(rng.choice(CO_PURCHASE_GROUPS), k=3)
        + rng.sample(PRODUCT_NAMES, rng.randrange(3))
        for _ in range(200)
    ]
    lookups = [
        (
            rng.choice([None, "Sal", *PRODUCT_NAMES[:9]]),
            *(rng.choice((None, None, 0.0, x, 99.0, math.nan)) for x in thresholds),
        )
        for thresholds in [(0.03, 0.5, 3.0)] * 120
    ]
    return {
        "purchase_lines": random_lines(1),
        "line_feed": to_feed(random_lines(2, 150, first=385, days=range(362, 371))),
        "export_files": [
            (n, f"shop_{n // 2}.csv", NEW_YEAR + dt.timedelta(days=n), text)
            for n, text in enumerate(file_contents)
        ],
        "checkout_carts": [
            (n, "C1", NEW_YEAR, products) for n, products in enumerate(product_lists)
        ],
        "rule_lookups": [(n, NEW_YEAR, *lookup) for n, lookup in enumerate(lookups)],
        "product_catalog": [
            (name, f"P{n}", f"Aisle {n % 3}", 1.5 + n)
            for n, name in enumerate(PRODUCT_NAMES)
            if n % 5 != 1
        ],
        "planned_bundles": list(enumerate(product_lists[:40])),
    }


def write_shop_tables(data_dir: Path) -> str:
    """Write the tables from ``make_shop_tables`` to ``data_dir`` as Parquet files and return the directory path."""
    for table_name, rows in make_shop_tables().items():
        column_names = [column.split()[0] for column in SCHEMAS[table_name].split(", ")]
        column_types = [
            pa.int32() if name == "quantity" else None for name in column_names
        ]
        columns = list(map(pa.array, zip(*rows, strict=True), column_types))
        pq.write_table(
            pa.table(columns, column_names), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)
