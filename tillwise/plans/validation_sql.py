"""Reference SQL for the rule validation queries."""

from tillwise.plans.shared_sql import (
    WITH_BASKETS,
    WITH_RULES,
    matches,
    build_patterns_ctes,
)


def _build_rule_metrics_sql(prefix: str, condition: str) -> str:
    """Build the support, confidence and lift expressions for rule ``r`` over baskets that meet ``condition``."""
    baskets_sql = f"SELECT basket FROM baskets WHERE {condition}"
    from_matches = f"FROM matches m WHERE m.lhs = r.lhs AND m.consequent = r.consequent AND basket IN ({baskets_sql})"
    num_baskets = f"nullif((SELECT count(*) FROM ({baskets_sql})), 0)"
    antecedent_freq = f"nullif((SELECT count(*) {from_matches}), 0)"
    consequent_freq = f"nullif((SELECT count(*) FROM members WHERE product = r.consequent AND basket IN ({baskets_sql})), 0)"
    joint_freq = f"(SELECT count(*) {from_matches} AND bought)"
    return f"""{joint_freq} / {num_baskets} AS {prefix}_support, {joint_freq} / {antecedent_freq} AS {prefix}_confidence,
        {joint_freq} / {antecedent_freq} / ({consequent_freq} / {num_baskets}) AS {prefix}_lift"""


_WITH_EARLIER_RULES = f"""{WITH_BASKETS},
{build_patterns_ctes("SELECT 0, basket, unnest(products) FROM baskets WHERE sold_at < '2025-10-01'")}, {matches()}"""

RULE_SIGNIFICANCE = f"""{WITH_RULES}
SELECT antecedent, consequent, lift, support - p * q AS leverage, (1 - q) / nullif(1 - confidence, 0) AS conviction,
    n * pow(leverage, 2) / nullif(p * (1 - p) * q * (1 - q), 0) AS chi_square,
    coalesce(chi_square > 3.841, false) AS significant
FROM (SELECT *, antecedent_freq / n AS p, consequent_freq / n AS q FROM rules)"""

RULE_COVERAGE_BY_BASKET_SIZE = f"""{WITH_RULES}, {matches()}
SELECT len(products) AS num_items, count(DISTINCT basket) AS baskets,
    count(DISTINCT basket) FILTER (consequent IS NOT NULL) AS matched_baskets,
    count(DISTINCT basket) FILTER (bought) AS confirmed_baskets,
    count(DISTINCT basket) FILTER (NOT bought) AS offer_baskets
FROM baskets LEFT JOIN matches USING (basket) GROUP BY ALL"""

WEEKEND_RULE_SHIFT = f"""{WITH_RULES}, {matches()}
SELECT antecedent, consequent, {_build_rule_metrics_sql("weekday", "isodow(sold_at) < 6")},
    {_build_rule_metrics_sql("weekend", "isodow(sold_at) >= 6")}
FROM rules r"""

RULE_HOLDOUT_VALIDATION = f"""{_WITH_EARLIER_RULES}
SELECT *, coalesce(test_support >= 0.01 AND test_confidence >= 0.2, false) AS holds
FROM (SELECT antecedent, consequent, confidence AS train_confidence, lift AS train_lift,
          {_build_rule_metrics_sql("test", "sold_at >= '2025-10-01'")}
      FROM rules r)"""

RECOMMENDATION_HIT_RATE = f"""{_WITH_EARLIER_RULES},
trials AS (SELECT basket, unnest(products) AS hidden FROM baskets WHERE sold_at >= '2025-10-01' AND len(products) > 1),
guesses AS (
    SELECT hidden, consequent,
        row_number() OVER (PARTITION BY basket, hidden ORDER BY max(round(lift, 9)) DESC, consequent) AS rank
    FROM trials JOIN matches USING (basket) WHERE NOT list_contains(lhs, hidden) AND (NOT bought OR consequent = hidden)
    GROUP BY basket, hidden, consequent)
SELECT *, hits / nullif(trials, 0) AS hit_rate
FROM (SELECT k, (SELECT count(*) FROM trials) AS trials,
          (SELECT count(*) FROM guesses WHERE consequent = hidden AND rank <= k) AS hits
      FROM unnest([1, 3, 10]::BIGINT[]) cutoffs(k))"""
