"""Logistic regression model of whether a basket with an offer's trigger product also contains the offered product."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    lit,
    log,
    rint,
    size,
    sort_array,
    struct,
)

from tillwise.functions import utc
from tillwise.functions.odds import log_loss, logit, sigmoid
from tillwise.operators.containment import ProductLookup
from tillwise.operators.frames import evaluate_once
from tillwise.operators.itemsets import partitioned_itemsets
from tillwise.operators.rules import derive_rules, one_product_rules
from tillwise.scratch import materialize_with_count, materialize
from tillwise.sources.tables import inline_table, save_table, table_path
from tillwise.thresholds import CROSS_SELL_MIN_CONFIDENCE, Thresholds

OFFER_THRESHOLDS = Thresholds(min_confidence=CROSS_SELL_MIN_CONFIDENCE)


@dataclass(frozen=True)
class PropensityModel:
    """Cross-sell offers and the coefficients that map basket features to the log-odds of conversion.

    Attributes:
        offers: ``trigger_product``, ``offer`` and ``confidence``, plus the competing triggers for the same product.
        weights: Coefficients by feature name. If empty, the log-odds equal the ``intercept``.
    """

    offers: DataFrame
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        baskets: DataFrame,
        num_baskets: int,
        thresholds: Thresholds = OFFER_THRESHOLDS,
    ) -> "PropensityModel":
        """Mine offers from materialized, dated baskets and fit the classifier on the same baskets."""
        pairs = partitioned_itemsets(
            baskets, num_baskets, thresholds.min_count(num_baskets), max_size=2
        )
        rules = one_product_rules(derive_rules(pairs, thresholds.min_confidence))
        offers = rules.select(
            "trigger_product", col("consequent").alias("offer"), "confidence"
        )
        offers = materialize(_with_competing_triggers(offers))
        # Aggregate identical examples into weighted rows so that the training set size plateaus as data grows.
        features = list(_feature_columns())
        label = col("bought").cast("double").alias("label")
        examples, num_examples = materialize_with_count(
            _build_examples(baskets, offers).groupBy(label, *features).count()
        )
        if not num_examples:
            return cls(offers, 0.0, {})
        vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
            examples
        )
        model = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
        ).fit(vectors)
        return cls(
            offers,
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PropensityModel":
        """Load a saved model."""
        intercept, weights = spark.read.parquet(table_path(folder, "weights")).first()
        return cls(spark.read.parquet(table_path(folder, "offers")), intercept, weights)

    def save(self, folder: str) -> None:
        """Save the offers and weights, overwriting any existing tables."""
        schema = "intercept double, weights map<string, double>"
        save_table(self.offers, folder, "offers")
        save_table(
            inline_table(
                self.offers.sparkSession, schema, [(self.intercept, self.weights)]
            ),
            folder,
            "weights",
        )

    def predict(self, baskets: DataFrame) -> DataFrame:
        """Return ``bought``, its predicted ``probability`` and ``confidence`` per dated basket and triggered offer."""
        log_odds = sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        probability = sigmoid(log_odds).alias("probability")
        return _build_examples(baskets, self.offers).select(
            "transaction_id",
            "trigger_product",
            "offer",
            "bought",
            probability,
            "confidence",
        )


def compute_log_losses(predictions: DataFrame) -> DataFrame:
    """Return one row with the log loss of the model and of a baseline using each offer's training confidence."""
    return predictions.agg(
        count("*").alias("predictions"),
        log_loss(col("probability"), col("bought")).alias("model_log_loss"),
        log_loss(col("confidence"), col("bought")).alias("confidence_log_loss"),
    )


def _with_competing_triggers(offers: DataFrame) -> DataFrame:
    """Add all ``triggers`` of each offered product and their ``confidences``, sorted by descending confidence."""
    ranked = sort_array(
        collect_list(struct("confidence", "trigger_product")), asc=False
    )
    triggers_by_offer = offers.groupBy("offer").agg(
        ranked.trigger_product.alias("triggers"), ranked.confidence.alias("confidences")
    )
    return offers.join(triggers_by_offer, "offer")


def _build_examples(baskets: DataFrame, offers: DataFrame) -> DataFrame:
    return (
        ProductLookup(offers, "trigger_product")
        .join(baskets)
        .withColumn("held", evaluate_once(array_intersect("triggers", "items")))
        .withColumn("bought", array_contains("items", col("offer")))
        .withColumns(_feature_columns())
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions. To avoid label leakage, none depends on whether the offer was bought."""
    best_confidence = element_at(
        "confidences", array_position("triggers", col("held")[0]).cast("int")
    )
    raw_features = {
        "own_log_odds": logit(col("confidence")),
        "best_log_odds": logit(best_confidence),
        "log_triggers": log(size("held")),
        "log_other_items": log(size("items") - col("bought").cast("int")),
        "weekend": coalesce(utc.is_weekend("sold_at").cast("double"), lit(0.0)),
    }
    # Rounding to one decimal is precise enough for the fit and lets far more examples be aggregated.
    return {name: rint(value * 10) / 10 for name, value in raw_features.items()}
