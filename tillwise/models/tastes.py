"""Learn customer preferences with MLlib's implicit-feedback ALS and recommend unpurchased products."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    xxhash64,
)

from tillwise.functions.validity import is_valid_line
from tillwise.functions.vectors import squared_norm
from tillwise.kernels.scoring import recommend_unpurchased
from tillwise.operators.frames import with_row_number, union_by_name, top_n
from tillwise.scratch import materialize_with_count, prepare_lookup_table, spool
from tillwise.sources.tables import inline_table, save_table, table_path

# An extra factor adds a popularity bias to each score: this weight times the product's share of all customers.
# With sparse purchase histories, the learned factors alone predict worse than popularity does.
POPULARITY_WEIGHT = 2.0

PURCHASES_PER_BLOCK = 20_000_000

# ALS sends all buyers of a product to one task. Products with more buyers than this are salted to limit skew,
# and the factors of their salted keys are summed.
BUYERS_PER_PART = 1_000_000

# Number of product factor vectors per broadcast, and number of scores a task holds in memory at once.
FIRST_BLOCK_PRODUCTS = 1_000
MAX_BLOCK_PRODUCTS = 100_000
SCORES_PER_STEP = 4_000_000

_SCORES = "customer_id string, product bigint, score double"


@dataclass(frozen=True)
class TasteModel:
    """Latent factors whose dot product scores a product for a customer.

    Attributes:
        customers: ``customer_id``, ``factors`` and ``bought``, the indices of the customer's purchased products.
        products: ``product_name``, ``factors`` and ``product``, a 1-based index by descending customer count.
    """

    customers: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls, lines: DataFrame, rank: int = 8, iterations: int = 6, seed: int = 0
    ) -> "TasteModel":
        """Fit the model on valid lines that have a customer id."""
        interactions, num_purchases = materialize_with_count(_purchases(lines), spool)
        by_popularity = [desc("count"), "product_name"]
        products = with_row_number(
            interactions.groupBy("product_name").count(), by_popularity, "product"
        )
        # Each list holds distinct products, so even the walk-in account's list is bounded by the catalog size.
        histories = interactions.join(
            prepare_lookup_table(products), "product_name"
        ).groupBy("customer_id")
        histories = histories.agg(sort_array(collect_list("product")).alias("bought"))
        histories, num_customers = materialize_with_count(histories, spool)
        customers = with_row_number(histories, ["customer_id"], "customer", store=spool)

        purchases = customers.select("customer", explode("bought").alias("product"))
        purchases = purchases.join(
            prepare_lookup_table(products.select("product", "count")), "product"
        )
        counts = num_purchases, products.count()
        customer_factors, product_factors = _factorize(
            purchases, *counts, rank, iterations, seed
        )
        popularity = POPULARITY_WEIGHT * col("count") / num_customers
        return cls(
            _append_factor(customer_factors, "customer", customers, lit(1.0)).drop(
                "customer"
            ),
            _append_factor(product_factors, "product", products, popularity).drop(
                "count"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TasteModel":
        """Load a saved model."""
        return cls(
            *(
                spark.read.parquet(table_path(folder, name))
                for name in ("customers", "products")
            )
        )

    def save(self, folder: str) -> None:
        """Save both factor tables, overwriting any existing ones."""
        save_table(self.customers, folder, "customers")
        save_table(self.products, folder, "products")

    def recommend(self, limit: int = 10) -> DataFrame:
        """Return the exact top ``limit`` unpurchased products per customer, with ``rank`` and ``score``.

        Products are scored in blocks by descending factor norm. A score is bounded by the product of the two
        norms, so a customer is pruned once no later block can improve their recommendations.
        """
        products = with_row_number(
            self.products.withColumn("length", _factor_norm()),
            [desc("length"), "product"],
            "position",
        )
        num_products = products.count()
        pending = self.customers
        offset = 0
        block_size = FIRST_BLOCK_PRODUCTS
        top_scores = inline_table(products.sparkSession, f"{_SCORES}, rank bigint")
        while offset < num_products:
            block = products.filter(
                col("position").between(offset + 1, offset + block_size)
            )
            block = block.select("product", "factors", "length").toArrow()
            candidates = union_by_name(
                [top_scores, _top_products_in_block(pending, block, limit)]
            )
            top_scores = spool(
                top_n(candidates, limit, [desc("score"), "product"], by=["customer_id"])
            )
            offset = offset + block_size
            block_size = min(10 * block_size, MAX_BLOCK_PRODUCTS)
            if offset < num_products:
                cutoff_scores = top_scores.filter(col("rank") == limit).select(
                    "customer_id", "score"
                )
                can_improve = isnull("score") | (
                    col("score") < _factor_norm() * pc.min(block["length"]).as_py()
                )
                pending = (
                    pending.join(cutoff_scores, "customer_id", "left")
                    .filter(can_improve)
                    .drop("score")
                )
                pending, num_pending = materialize_with_count(pending, spool)
                if not num_pending:
                    break
        return top_scores.join(self.products, "product").select(
            "customer_id", "rank", "product_name", "score"
        )

    def most_bought(self, limit: int = 10) -> DataFrame:
        """Return the popularity baseline: each customer's unpurchased products with the most buyers."""
        top_products = sequence(lit(1).cast("long"), F.size("bought") + limit)
        unpurchased = explode(F.slice(array_except(top_products, "bought"), 1, limit))
        recommendations = self.customers.select(
            "customer_id", unpurchased.alias("product")
        )
        return recommendations.join(self.products, "product").select(
            "customer_id", "product_name"
        )


def count_hits(holdout_lines: DataFrame, **methods: DataFrame) -> DataFrame:
    """Count ``recommendations`` and ``hits`` (those the customer later purchased) for each named ``method``."""
    recommendations = union_by_name(
        df.select(lit(method).alias("method"), "customer_id", "product_name")
        for method, df in methods.items()
    )
    purchases = _purchases(holdout_lines).withColumn("hit", lit(True))
    return (
        recommendations.join(purchases, ["customer_id", "product_name"], "left")
        .groupBy("method")
        .agg(count("*").alias("recommendations"), count("hit").alias("hits"))
    )


def _purchases(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(is_valid_line())
        .select("customer_id", "product_name")
        .dropna()
        .distinct()
    )


def _factor_norm() -> Column:
    return sqrt(squared_norm("factors"))


def _append_factor(
    factors: DataFrame, key: str, entities: DataFrame, extra: Column
) -> DataFrame:
    joined = entities.join(factors.toDF(key, "factors"), key)
    return joined.withColumn(
        "factors", array_append(col("factors").cast("array<double>"), extra)
    )


def _factorize(
    purchases: DataFrame,
    size: int,
    num_products: int,
    rank: int,
    iterations: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Fit customer and product factors on ``size`` distinct purchases, each with its product's buyer ``count``."""
    spark = purchases.sparkSession
    if not size:
        return (inline_table(spark, "id int, features array<float>"),) * 2
    estimator = ALS(
        rank=rank,
        maxIter=iterations,
        seed=seed,
        implicitPrefs=True,
        alpha=2.0,
        regParam=0.3,
    )
    num_blocks = max(spark.sparkContext.defaultParallelism, size // PURCHASES_PER_BLOCK)
    # ALS partitions items by id modulo the block count, so this stride puts consecutive salts in consecutive blocks.
    stride = (num_products // num_blocks + 1) * num_blocks + 1
    salt = pmod(xxhash64("customer"), ceil(col("count") / BUYERS_PER_PART))
    ratings = purchases.select("customer", col("product") + salt * stride, lit(1))
    model = estimator.setNumBlocks(num_blocks).fit(
        ratings.toDF("user", "item", "rating")
    )
    summed_factors = array(*(F.sum(col("features")[dim]) for dim in range(rank)))
    return model.userFactors, model.itemFactors.groupBy(col("id") % stride).agg(
        summed_factors
    )


def _top_products_in_block(
    customers: DataFrame, block: pa.Table, limit: int
) -> DataFrame:
    """Return each customer's top-scoring unpurchased products within one block."""
    broadcast_block = customers.sparkSession.sparkContext.broadcast(
        block.combine_chunks().to_batches()
    )
    chunk_size = max(1, SCORES_PER_STEP // max(1, len(block)))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield recommend_unpurchased(
                    batch.slice(start, chunk_size), broadcast_block.value[0], limit
                )

    return customers.mapInArrow(score_partition, _SCORES)
