"""Logistic regression model of whether a customer repurchases a product within the forecast horizon.

Training uses a temporal split: features for each customer-product pair are computed as of one horizon before the
history ends, and labels come from that final window. Features are rates and shares, so they generalize to a longer
history.
"""

import datetime as dt
from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log,
    rint,
    try_divide,
    when,
)

from tillwise.functions import utc
from tillwise.functions.odds import log_loss, sigmoid
from tillwise.functions.validity import is_valid_line
from tillwise.scratch import (
    materialize_with_count,
    prepare_lookup_table,
    materialize_with_metrics,
    spool,
)
from tillwise.sources.tables import inline_table, save_table, table_path

HORIZON_DAYS = 28

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_name"]
_MODEL_SCHEMA = "horizon_days int, intercept double, weights map<string, double>"


@dataclass(frozen=True)
class RepurchaseModel:
    """Coefficients that map customer-product features to the log-odds of a repurchase within ``horizon_days``."""

    horizon_days: int
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, purchases: DataFrame, end_date: dt.date, horizon_days: int = HORIZON_DAYS
    ) -> "RepurchaseModel":
        """Fit on materialized ``purchase_days`` before ``end_date``.

        If the history spans no more than one horizon, the model always predicts 0.5.
        """
        training_data = _build_examples(
            purchases, end_date - dt.timedelta(horizon_days), horizon_days
        )
        features = list(_feature_columns())
        # Aggregate identical examples into weighted rows so that the training set size plateaus as data grows.
        label = col("bought_again").cast("double").alias("label")
        examples, num_examples = materialize_with_count(
            training_data.groupBy(label, *features).count()
        )
        if not num_examples:
            return cls(horizon_days, 0.0, {})
        vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
            examples
        )
        model = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
        ).fit(vectors)
        weights = dict(
            zip(features, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(horizon_days, model.intercept, weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RepurchaseModel":
        """Load a saved model."""
        return cls(*spark.read.parquet(table_path(folder, "weights")).first())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, overwriting any existing one."""
        save_table(
            inline_table(spark, _MODEL_SCHEMA, [astuple(self)]), folder, "weights"
        )

    def forecast(self, purchases: DataFrame, cutoff: dt.date) -> DataFrame:
        """Return history, ``bought_again`` and ``probability`` per customer and product bought before ``cutoff``."""
        log_odds = sum(
            (weight * col(name) for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )
        return _build_examples(purchases, cutoff, self.horizon_days).select(
            *_CUSTOMER_PRODUCT_KEY,
            "purchase_days",
            "last_day",
            "bought_again",
            sigmoid(log_odds).alias("probability")
        )


def purchase_days(lines: DataFrame) -> DataFrame:
    """Return distinct ``customer_id``, ``product_name`` and UTC ``day`` rows from valid lines, dropping nulls."""
    return (
        lines.filter(is_valid_line())
        .select(*_CUSTOMER_PRODUCT_KEY, utc.day("timestamp").alias("day"))
        .dropna()
        .distinct()
    )


def compute_forecast_losses(forecasts: DataFrame) -> DataFrame:
    """Return one row with the log loss of the forecasts and of the best constant-probability baseline."""
    rate = avg(col("bought_again").cast("double"))
    return forecasts.agg(
        count("*").alias("predictions"),
        log_loss(col("probability"), col("bought_again")).alias("model_log_loss"),
        coalesce(-rate * log(rate) - (1 - rate) * log(1 - rate), lit(0.0)).alias(
            "constant_log_loss"
        ),
    )


def _build_examples(
    purchases: DataFrame, cutoff: dt.date, horizon_days: int
) -> DataFrame:
    """Build a labelled example per customer-product pair seen before ``cutoff``, with point-in-time features."""
    day = col("day")
    is_before_cutoff = day < cutoff
    pairs = (
        purchases.filter(day < cutoff + dt.timedelta(horizon_days))
        .groupBy(_CUSTOMER_PRODUCT_KEY)
        .agg(
            count_if(is_before_cutoff).alias("purchase_days"),
            F.min(day).alias("first_day"),
            F.max(when(is_before_cutoff, day)).alias("last_day"),
            bool_or(~is_before_cutoff).alias("bought_again"),
        )
    )
    pairs, metrics = materialize_with_metrics(
        pairs.filter("purchase_days > 0"),
        spool,
        first=F.min("first_day"),
        all=count("*"),
    )
    visits = purchases.filter(is_before_cutoff).groupBy("customer_id")
    visits = visits.agg(
        count_distinct(day).alias("visits"), F.max(day).alias("last_visit")
    )
    products = pairs.groupBy("product_name").agg(
        count("*").alias("buyers"), F.sum("purchase_days").alias("sales")
    )
    global_stats = {
        "start": lit(cutoff),
        "history_days": lit((cutoff - (metrics["first"] or cutoff)).days),
        "num_pairs": lit(metrics["all"]),
    }
    joined = pairs.join(prepare_lookup_table(products), "product_name").join(
        prepare_lookup_table(visits), "customer_id"
    )
    return joined.withColumns(global_stats).withColumns(_feature_columns())


def _feature_columns() -> dict[str, Column]:
    raw_features = {
        "log_purchase_days": col("purchase_days"),
        "log_days_since_purchase": datediff("start", "last_day"),
        "log_visit_rate": try_divide("visits", "history_days"),
        "log_days_since_visit": datediff("start", "last_visit"),
        "log_popularity": try_divide("buyers", "num_pairs"),
        "log_sales_per_buyer": col("sales") / col("buyers"),
    }
    # Rounding to the nearest 0.2 is precise enough for the fit and lets far more examples be aggregated.
    return {name: rint(5 * log(value)) / 5 for name, value in raw_features.items()}
