"""Process a log of rule-browser requests in one batch. Identical requests are deduplicated and evaluated once.

An unset (null) filter defaults to 0. A NaN filter matches nothing, because Spark orders NaN above every number.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    sequence,
    when,
)

from tillwise.functions.measures import by_lift_and_confidence
from tillwise.operators.browsing import MAX_PAIRINGS, explode_antecedents
from tillwise.operators.frames import with_row_number, top_n
from tillwise.operators.rules import RULE_COLUMNS
from tillwise.scratch import prepare_lookup_table, materialize_with_metrics

BANDS_PER_MEASURE = 8

_MEASURES = ("support", "confidence", "lift")
_FILTER_COLUMNS = [f"min_{measure}" for measure in _MEASURES]


def count_matching_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each request's matching rule count (``shown_rules``), their ``best_lift``, and ``total_rules``.

    Each measure is bucketed into bands at the rules' quantiles, which maps a request's filters to one grid
    cell. Rules in strictly higher bands match every request in a cell, so they are pre-aggregated.
    Each request is joined on its cell and compared individually only with rules that share one of its bands.
    """
    percentiles = [band / BANDS_PER_MEASURE for band in range(1, BANDS_PER_MEASURE)]
    rules, metrics = materialize_with_metrics(
        rules.select(*_MEASURES),
        total=count("*"),
        **{name: percentile_approx(name, percentiles) for name in _MEASURES},
    )
    requests = _with_defaults(requests)
    filters = requests.select(_FILTER_COLUMNS).distinct()
    rules = rules.withColumn("best_lift", col("lift"))
    band_cols = [f"{name}_band" for name in _MEASURES]
    for name, filter_col, band_col in zip(
        _MEASURES, _FILTER_COLUMNS, band_cols, strict=True
    ):
        boundaries = sorted(set(metrics[name] or ()))
        rule_band = _band(col(name), boundaries)
        filters = filters.withColumn(band_col, _band(col(filter_col), boundaries))
        rules = rules.withColumn(band_col, explode(sequence(lit(0), rule_band)))
        rules = rules.withColumn(
            name, when(col(band_col) == rule_band, col(name)).otherwise(math.inf)
        )
    grid = prepare_lookup_table(
        rules.groupBy(*band_cols, *_MEASURES).agg(
            count("*").alias("rules"), F.max("best_lift").alias("best_lift")
        )
    )
    match_counts = prepare_lookup_table(
        filters.join(grid, band_cols)
        .filter(_passes_filters())
        .groupBy(_FILTER_COLUMNS)
        .agg(F.sum("rules").alias("shown_rules"), F.max("best_lift").alias("best_lift"))
    )
    return (
        requests.join(match_counts, _FILTER_COLUMNS, "left")
        .select(
            "request_id",
            "shown_rules",
            "best_lift",
            lit(metrics["total"]).cast("long").alias("total_rules"),
        )
        .fillna(0, "shown_rules")
    )


def search_rules_per_request(
    requests: DataFrame, rules: DataFrame, limit: int = MAX_PAIRINGS
) -> DataFrame:
    """For each request, return the top rules that pass its filters and contain its product in the antecedent."""
    requests = _with_defaults(requests)
    search_cols = ["product_name", *_FILTER_COLUMNS]
    ranked = prepare_lookup_table(
        explode_antecedents(
            with_row_number(
                rules.select(*RULE_COLUMNS), by_lift_and_confidence(), "position"
            )
        )
    )
    matches = (
        requests.select(search_cols)
        .distinct()
        .join(ranked, "product_name")
        .filter(_passes_filters())
    )
    top_matches = prepare_lookup_table(
        top_n(matches, limit, ["position"], by=search_cols)
    )
    return requests.join(top_matches, search_cols).select(
        "request_id", "rank", *RULE_COLUMNS
    )


def _with_defaults(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {filter_col: coalesce(filter_col, lit(0.0)) for filter_col in _FILTER_COLUMNS}
    )


def _passes_filters() -> Column:
    return reduce(
        operator.and_, (col(measure) >= col(f"min_{measure}") for measure in _MEASURES)
    )


def _band(value: Column, boundaries: list[float]) -> Column:
    return sum(((value >= boundary).cast("int") for boundary in boundaries), lit(0))
