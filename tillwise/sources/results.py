"""Read and write the results directory of an analysis.

Reports for people and spreadsheets are written as CSV and JSON. Downstream jobs read the Parquet tables under
``model/`` instead, where itemsets are stored as arrays and product names are unambiguous.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwise.errors import MissingResultsError
from tillwise.functions.measures import by_freq, by_lift_and_confidence
from tillwise.functions.sets import parse_itemset, format_itemset
from tillwise.sources import files
from tillwise.sources.csv_files import csv_reader, write_csv
from tillwise.sources.tables import inline_table

ITEMSETS = "model/itemsets"
RULES = "model/rules"
ITEMSET_REPORT = "frequent_itemsets.csv"
RULE_REPORT = "association_rules.csv"
INSIGHT_REPORT = "business_insights.csv"
SCALING_REPORT = "performance_results.csv"
REFUSED_FILES_REPORT = "refused_files.csv"
SUMMARY = "evaluation_summary.json"
CLEANING_STATISTICS = "cleaning_statistics.json"
RUN_LOG = "run_log.txt"

# Summary field for the mining time in seconds, regardless of the algorithm used.
FIT_TIME = "fpgrowth_fit_time_seconds"

SCHEMAS = {
    ITEMSETS: "items array<string>, num_items bigint, freq bigint, support double, num_baskets bigint, run_id string",
    RULES: (
        "antecedent array<string>, consequent string, support double, confidence double, lift double, "
        "freq bigint, antecedent_freq bigint, consequent_freq bigint, num_baskets bigint, run_id string"
    ),
    ITEMSET_REPORT: "items string, num_items bigint, freq bigint, support double",
    RULE_REPORT: "antecedent string, consequent string, confidence double, lift double, support double",
    INSIGHT_REPORT: "insight_type string, detail string, metric string, value double",
    SCALING_REPORT: (
        "dataset_size_transactions bigint, raw_row_count bigint, "
        "num_transactions_after_cleaning bigint, num_unique_products bigint, "
        "preprocessing_time_sec double, fpgrowth_time_sec double, total_time_sec double, "
        "num_frequent_itemsets bigint, num_association_rules bigint, throughput_txn_per_sec double"
    ),
    REFUSED_FILES_REPORT: (
        "file_id bigint, file_name string, status string, data_rows bigint, missing_columns string, path string"
    ),
    SUMMARY: (
        "algorithm string, "
        "parameters struct<minSupport: double, minConfidence: double>, "
        "dataset struct<raw_row_count: bigint, clean_row_count: bigint, duplicates_removed: bigint, "
        "num_transactions: bigint, num_unique_products: bigint>, "
        "results struct<num_frequent_itemsets: bigint, num_association_rules: bigint, "
        f"{FIT_TIME}: double>, "
        "rule_quality struct<avg_support: double, avg_confidence: double, avg_lift: double, max_lift: double, "
        "rules_with_lift_above_1: bigint>, "
        "evaluation_notes string"
    ),
    CLEANING_STATISTICS: (
        "raw_row_count bigint, after_transaction_id_validation bigint, after_product_name_validation bigint, "
        "after_quantity_validation bigint, after_price_validation bigint, duplicates_removed bigint, "
        "clean_row_count bigint, num_transactions bigint, num_unique_products bigint"
    ),
    RUN_LOG: "value string",
}


@dataclass(frozen=True)
class ResultsFolder:
    """Reads and writes named results using their declared schemas. Each write overwrites the previous one."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the path of the named result."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the result exists, either as a completed Spark write or as a single file."""
        return files.is_complete(
            self.spark, self.location(name)
        ) or files.is_write_complete(self.spark, self.location(name))

    def require(self, *names: str) -> None:
        """Raise ``MissingResultsError`` listing any of the named results that are missing or incomplete."""
        missing_paths = [self.location(name) for name in names if not self.has(name)]
        if missing_paths:
            raise MissingResultsError(
                f"missing or unfinished: {', '.join(missing_paths)}; run the analysis first"
            )

    def write(self, name: str, df: DataFrame) -> None:
        """Write the declared columns of ``df`` in the format given by the name's extension, defaulting to Parquet."""
        df = df.to(_get_schema(name))
        if name.endswith(".csv"):
            write_csv(df, self.path, name)
        else:
            df.write.save(
                self.location(name),
                _get_file_format(name),
                "overwrite",
                ignoreNullFields=False,
                pretty=True,
            )

    def write_rows(self, name: str, rows: Sequence[Sequence]) -> None:
        """Write a few rows, given in the declared column order, as a single file."""
        self.write(name, inline_table(self.spark, SCHEMAS[name], rows).coalesce(1))

    def read(self, name: str) -> DataFrame:
        """Read a result using its declared schema.

        Raises:
            MissingResultsError: if the result is missing or incomplete.
        """
        self.require(name)
        if name.endswith(".csv"):
            reader = csv_reader(self.spark, multiline=True)
        else:
            reader = self.spark.read.format(_get_file_format(name)).option(
                "multiLine", True
            )
        return reader.load(self.location(name), schema=SCHEMAS[name])

    def read_optional(self, name: str) -> DataFrame:
        """Read a report, or return an empty DataFrame if it is missing.

        The report may have been written externally, so columns are resolved by name. Missing columns and
        unparseable values become null.
        """
        if not self.has(name):
            return inline_table(self.spark, SCHEMAS[name])
        if not name.endswith(".csv"):
            return self.read(name)
        raw_df = csv_reader(self.spark, multiline=True).load(self.location(name))
        columns = {
            field: col(field.name) if field.name in raw_df.columns else lit(None)
            for field in _get_schema(name)
        }
        return raw_df.select(
            *(
                column.try_cast(field.dataType).alias(field.name)
                for field, column in columns.items()
            )
        )

    def save_itemsets(self, itemsets: DataFrame) -> str:
        """Save itemsets under a new run id, and return that id."""
        run_id = uuid.uuid4().hex
        self.write(ITEMSETS, itemsets.withColumn("run_id", lit(run_id)))
        return run_id

    def save_model(
        self, itemsets: DataFrame, rules: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Save itemsets and rules under the same run id, and return DataFrames backed by the saved tables."""
        run_id = self.save_itemsets(itemsets)
        self.write(RULES, rules.withColumn("run_id", lit(run_id)))
        return self.read(ITEMSETS).drop("run_id"), self.read(RULES).drop("run_id")

    def save_reports(self, itemsets: DataFrame, rules: DataFrame) -> None:
        """Write CSV reports of itemsets by descending support and rules by descending lift and confidence."""
        self.write(
            ITEMSET_REPORT,
            itemsets.orderBy(by_freq()).withColumn("items", format_itemset("items")),
        )
        self.write(
            RULE_REPORT,
            rules.orderBy(by_lift_and_confidence()).withColumn(
                "antecedent", format_itemset("antecedent")
            ),
        )

    def load_model(self, allow_empty: bool = False) -> tuple[DataFrame, DataFrame]:
        """Load the saved itemsets and rules, falling back to the CSV reports if there is no ``model/`` directory.

        Raises:
            MissingResultsError: if either is missing, incomplete or (unless ``allow_empty``) empty; or if
                their run ids differ because a run stopped between the two writes.
        """
        from_reports = not files.exists(self.spark, self.location("model"))
        names = (ITEMSET_REPORT, RULE_REPORT) if from_reports else (ITEMSETS, RULES)
        self.require(*names)
        itemsets, rules = map(self.read, names)
        first_rows = [itemsets.first(), rules.first()]
        empty_paths = [
            self.location(name)
            for name, row in zip(names, first_rows, strict=True)
            if row is None
        ]
        if empty_paths and not allow_empty:
            raise MissingResultsError(
                f"empty: {', '.join(empty_paths)}; mine again with lower thresholds"
            )
        if from_reports:
            return itemsets.withColumn(
                "items", parse_itemset("items")
            ), rules.withColumn("antecedent", parse_itemset("antecedent"))
        if not empty_paths and first_rows[0].run_id != first_rows[1].run_id:
            raise MissingResultsError(
                f"{self.location(RULES)} is older than the itemsets beside it; mine again"
            )
        return itemsets.drop("run_id"), rules.drop("run_id")


def _get_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def _get_file_format(name: str) -> str:
    return {"json": "json", "txt": "text"}.get(name.rpartition(".")[2], "parquet")
