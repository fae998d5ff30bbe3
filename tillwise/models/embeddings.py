"""Product embeddings in which frequently co-purchased products have high cosine similarity.

Random vectors are iteratively averaged over the co-purchase graph, as in FastRP (Chen et al., CIKM 2019).
Baskets are read only to build the weighted graph. All later steps are joins on product-level tables, so no
single machine has to hold the whole vocabulary.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from tillwise.functions.vectors import squared_norm
from tillwise.operators.codes import CodedBaskets, encode
from tillwise.operators.copurchase import with_member_counts
from tillwise.operators.frames import add_swapped_rows, evaluate_once
from tillwise.operators.pairs import count_frequent_pairs
from tillwise.scratch import prepare_lookup_table, materialize

# Gives a product's own vector the same weight as a neighbour with a cosine similarity of 0.2.
SELF_LOOP_WEIGHT = 0.04

# A single co-occurrence is not evidence of an association.
MIN_SHARED_BASKETS = 2


def embed_products(
    baskets: DataFrame, dimensions: int = 32, min_freq: int = 5, iterations: int = 3
) -> DataFrame:
    """Return ``product_name``, ``freq`` and a unit-norm ``embedding`` for products in at least ``min_freq`` baskets."""
    encoded = encode(
        baskets.select(xxhash64("transaction_id").alias("basket"), "items")
    ).without_rare(min_freq)
    # Seed each product's initial vector from its baskets so that it does not depend on the product name.
    products = prepare_lookup_table(
        encoded.baskets.select("basket", explode("items").alias("code"))
        .groupBy("code")
        .agg(count("*").alias("freq"), bit_xor("basket").alias("seed"))
    )
    edges = materialize(_build_weighted_edges(encoded, products))

    random_vector = transform(
        sequence(lit(1), lit(dimensions)), lambda dim: xxhash64("seed", dim) / 2.0**63
    )
    weighted_sum = array(
        *(expr(f"sum(weight * embedding[{dim}])") for dim in range(dimensions))
    )
    vectors = _normalize_embeddings(
        products.select("code", random_vector.alias("embedding"))
    )
    for _ in range(iterations):
        neighbours = edges.join(
            prepare_lookup_table(vectors), col("product_b") == col("code")
        )
        vectors = _normalize_embeddings(
            neighbours.groupBy(col("product_a").alias("code")).agg(
                weighted_sum.alias("embedding")
            )
        )
    return vectors.join(encoded.products, "code").select(
        "product_name", "freq", "embedding"
    )


def _build_weighted_edges(encoded: CodedBaskets, products: DataFrame) -> DataFrame:
    """Build symmetric edges, plus a low-weight self-loop per product so that every product has an edge.

    The edge weight is the square of the pair's cosine similarity in excess of chance. Squaring prevents
    many spurious associations from outweighing a few strong ones.
    """
    pairs = count_frequent_pairs(encoded.baskets, MIN_SHARED_BASKETS, encoded.longest)
    excess = col("freq") - col("freq_a") / encoded.num_baskets * col("freq_b")
    edges = (
        with_member_counts(pairs, products.withColumnRenamed("code", "product_name"))
        .filter(excess > 0)
        .select(
            "product_a",
            "product_b",
            (excess * excess / col("freq_a") / col("freq_b")).alias("weight"),
        )
    )
    self_loops = products.select("code", "code", lit(SELF_LOOP_WEIGHT))
    return add_swapped_rows(edges, ("product_a", "product_b")).union(self_loops)


def _normalize_embeddings(vectors: DataFrame) -> DataFrame:
    vectors = vectors.withColumn(
        "length", evaluate_once(sqrt(squared_norm("embedding")))
    )
    return vectors.select(
        "code",
        transform("embedding", lambda value: value / col("length")).alias("embedding"),
    )
