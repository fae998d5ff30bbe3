"""Queries that train a model on the purchases, save it, and apply it."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions import utc
from tillwise.models.clusters import cluster_baskets, segment_customers
from tillwise.models.embeddings import embed_products
from tillwise.models.propensity import PropensityModel, compute_log_losses
from tillwise.models.repurchase import (
    RepurchaseModel,
    compute_forecast_losses,
    purchase_days,
)
from tillwise.models.tastes import TasteModel, count_hits
from tillwise.operators.baskets import build_dated_baskets
from tillwise.operators.validation import split_by_date
from tillwise.plans.inputs import HOLDOUT_START, load_baskets, load_catalog, load_lines
from tillwise.scratch import spool, new_scratch_path
from tillwise.sources.tables import save_table

logger = logging.getLogger(__name__)


def personal_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Recommend ten new products per training customer, and report holdout hits against a popularity baseline."""
    output_path = output_dir or new_scratch_path(spark, "tastes")
    lines = load_lines(spark, data_dir)
    is_train = col("timestamp") < utc.start_of_day(test_from)
    TasteModel.fit(lines.filter(is_train)).save(f"{output_path}/model")
    model = TasteModel.load(spark, f"{output_path}/model")
    recommendations = model.recommend()
    _save_and_log_evaluation(
        count_hits(
            lines.filter(~is_train),
            personal=recommendations,
            most_bought=model.most_bought(),
        ),
        output_path,
    )
    return recommendations


def cross_sell_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Predict offer acceptance for holdout baskets, and report log loss against a rule-confidence baseline."""
    output_path = output_dir or new_scratch_path(spark, "propensity")
    split = split_by_date(build_dated_baskets(load_lines(spark, data_dir)), test_from)
    model = PropensityModel.fit(split.earlier, split.num_earlier)
    model.save(f"{output_path}/model")
    predictions = spool(model.predict(split.later))
    _save_and_log_evaluation(compute_log_losses(predictions), output_path)
    return predictions.drop("confidence")


def repurchase_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Forecast which products each customer will repurchase within four weeks, and report the log loss."""
    output_path = output_dir or new_scratch_path(spark, "repurchase")
    purchases = spool(purchase_days(load_lines(spark, data_dir)))
    RepurchaseModel.fit(purchases, test_from).save(spark, f"{output_path}/model")
    forecasts = RepurchaseModel.load(spark, f"{output_path}/model").forecast(
        purchases, test_from
    )
    _save_and_log_evaluation(compute_forecast_losses(forecasts), output_path)
    return forecasts


def product_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save product embeddings in which co-purchased products have similar vectors."""
    output_path = output_dir or new_scratch_path(spark, "embeddings")
    return save_table(
        embed_products(load_baskets(spark, data_dir)), output_path, "product_vectors"
    )


def shopping_missions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster baskets into 20 shopping missions, and save the model with each cluster's top products."""
    missions = cluster_baskets(load_baskets(spark, data_dir))
    missions.save(output_dir or new_scratch_path(spark, "missions"))
    return missions.assignments


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into six segments by category mix, and save the model with each segment's mean mix."""
    segments = segment_customers(
        load_lines(spark, data_dir), load_catalog(spark, data_dir)
    )
    segments.save(output_dir or new_scratch_path(spark, "segments"))
    return segments.assignments


def _save_and_log_evaluation(metrics: DataFrame, output_path: str) -> None:
    for row in save_table(metrics, output_path, "evaluation").collect():
        logger.info("Evaluation on the later purchases: %s", row.asDict())
