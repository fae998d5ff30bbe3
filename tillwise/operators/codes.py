"""Encode product names as integers, which are several times cheaper to pair, aggregate and shuffle."""

import itertools
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tillwise.operators.baskets import product_counts, restricted_to
from tillwise.scratch import (
    apply_join_hint,
    materialize_with_metrics,
    estimate_size_bytes,
    spool,
)


@dataclass(frozen=True)
class CodedBaskets:
    """Materialized baskets whose ``items`` are sorted product codes.

    Attributes:
        products: ``code``, ``product_name`` and ``freq``, the number of baskets that contain the product.
        longest: the size of the largest basket.
    """

    baskets: DataFrame
    products: DataFrame
    num_baskets: int
    longest: int

    def decode(self, pairs: DataFrame) -> DataFrame:
        """Decode ``product_a`` and ``product_b`` to product names, and add their ``freq_a`` and ``freq_b``."""
        for side in ("a", "b"):
            lookup = self.products.toDF("code", f"product_{side}", f"freq_{side}")
            pairs = (
                pairs.withColumnRenamed(f"product_{side}", "code")
                .join(lookup, "code")
                .drop("code")
            )
        return pairs

    def without_rare(self, min_freq: int) -> "CodedBaskets":
        """Prune items that appear in fewer than ``min_freq`` baskets, as they cannot be in a frequent pair."""
        if min_freq <= 1:
            return self
        baskets = restricted_to(
            self.baskets, self.products.filter(col("freq") >= min_freq).select("code")
        )
        baskets, metrics = materialize_with_metrics(
            baskets, spool, longest=_max_basket_size()
        )
        return replace(self, baskets=baskets, **metrics)


def encode(baskets: DataFrame) -> CodedBaskets:
    """Encode each basket's ``items`` as product codes, preserving the other columns.

    A code is a hash of the name, so the baskets need no join. Codes are unique: on a hash collision
    (about a one in ten million chance for a million products), encoding is retried with the next seed.
    """
    for seed in itertools.count():
        hash_name = partial(_hashed, seed)
        encoded, basket_metrics = materialize_with_metrics(
            baskets.withColumn("codes", sort_array(transform("items", hash_name))),
            spool,
            num_baskets=count("*"),
            longest=_max_basket_size(),
        )
        products = (
            product_counts(encoded)
            .groupBy(hash_name(col("product_name")).alias("code"))
            .agg(
                F.min("product_name").alias("product_name"),
                F.sum("freq").alias("freq"),
                count("*").alias("names"),
            )
        )
        products, product_metrics = materialize_with_metrics(
            products,
            size=estimate_size_bytes(products),
            shared=count_if(col("names") > 1),
        )
        if not product_metrics["shared"]:
            encoded = encoded.drop("items").withColumnRenamed("codes", "items")
            return CodedBaskets(
                encoded,
                apply_join_hint(products.drop("names"), product_metrics["size"]),
                **basket_metrics,
            )


def _hashed(seed: int, name: Column) -> Column:
    return xxhash64(lit(seed), name)


def _max_basket_size() -> Column:
    return coalesce(F.max(size("items")), lit(0))
