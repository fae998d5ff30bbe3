"""Detect conflicting purchase lines and resolve product name variants to a master name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct, when

from tillwise.functions.validity import has_text, is_valid_line, passes
from tillwise.network.groups import connected_components
from tillwise.scratch import prepare_lookup_table, materialize


def find_conflicting_receipts(lines: DataFrame) -> DataFrame:
    """Find transactions whose lines, valid or not, have multiple customers or timestamps.

    Comparing min and max detects conflicts in one cheap pass. Distinct counts run only on the few flagged receipts.
    """
    lines = lines.filter(passes("transaction_id"))
    customers_differ, times_differ = (
        F.min(name) < F.max(name) for name in ("customer_id", "timestamp")
    )
    conflict_type = (
        when(customers_differ & times_differ, "both")
        .when(customers_differ, "customer")
        .when(times_differ, "time")
    )
    conflicts = (
        lines.groupBy("transaction_id").agg(conflict_type.alias("conflict")).dropna()
    )
    return (
        lines.join(prepare_lookup_table(conflicts), "transaction_id")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("num_lines"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("timestamp").alias("timestamps"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.min("conflict").alias("conflict"),
        )
    )


def find_name_variants(lines: DataFrame) -> DataFrame:
    """For product ids with multiple names, return each name, its share of the id's transactions and the main name."""
    sales = (
        lines.filter(is_valid_line())
        .select("product_id", "product_name", "transaction_id")
        .dropna()
    )
    name_counts = sales.groupBy("product_id").agg(
        count_distinct("product_name").alias("num_names")
    )
    sales = sales.join(
        prepare_lookup_table(name_counts.filter("num_names > 1")), "product_id"
    ).distinct()
    variants = sales.groupBy("product_id", "product_name", "num_names").agg(
        count("*").alias("transactions")
    )
    variants = materialize(variants)
    totals = sales.groupBy("product_id").agg(
        count_distinct("transaction_id").alias("total")
    )
    main_names = variants.groupBy("product_id").agg(
        _most_common_name().alias("main_name")
    )
    return (
        variants.join(totals, "product_id")
        .join(main_names, "product_id")
        .select(
            "product_id",
            "product_name",
            "transactions",
            (col("transactions") / col("total")).alias("share"),
            "num_names",
            "main_name",
        )
    )


def master_names(lines: DataFrame) -> DataFrame:
    """Map each name on a valid line to its product's ``master_name``, the variant with the most transactions.

    A product is a connected component of names linked by shared product ids. Blank ids create no edges, and
    neither do names of only tabs and spaces, which tills print for any product.
    """
    product_id = when(has_text(col("product_id")), col("product_id")).alias(
        "product_id"
    )
    sales = lines.filter(is_valid_line()).select(
        "transaction_id", "product_name", product_id
    )
    labels = materialize(sales.drop("transaction_id").distinct())
    nonblank_labels = labels.dropna().filter(col("product_name").rlike(r"[^ \t]"))
    min_names = nonblank_labels.groupBy("product_id").agg(
        F.min("product_name").alias("dst")
    )
    edges = (
        nonblank_labels.join(min_names, "product_id")
        .select(col("product_name").alias("src"), "dst")
        .filter("src != dst")
    )
    labels = labels.join(
        connected_components(edges).toDF("product_name", "product"),
        "product_name",
        "left",
    )
    labels = labels.withColumn("product", coalesce("product", "product_name"))

    sales = sales.drop("product_id").distinct()
    sales = sales.join(
        prepare_lookup_table(labels.select("product_name", "product").distinct()),
        "product_name",
    )
    variants = materialize(
        sales.groupBy("product", "product_name").agg(count("*").alias("transactions"))
    )
    masters = variants.groupBy("product").agg(
        _most_common_name().alias("master_name"), count("*").alias("num_names")
    )
    id_counts = labels.groupBy("product").agg(
        count_distinct("product_id").alias("num_ids")
    )
    totals = sales.groupBy("product").agg(
        count_distinct("transaction_id").alias("master_transactions")
    )
    return (
        variants.join(masters, "product")
        .join(id_counts, "product")
        .join(totals, "product")
        .drop("product")
    )


def apply_master_names(lines: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Return the valid lines with ``product_name`` replaced using the mapping from ``master_names``."""
    joined = lines.filter(is_valid_line()).join(
        prepare_lookup_table(name_mapping.select("product_name", "master_name")),
        "product_name",
    )
    return joined.withColumn("product_name", col("master_name")).select(lines.columns)


def _most_common_name() -> Column:
    return F.min(struct(-col("transactions"), "product_name"))["product_name"]
