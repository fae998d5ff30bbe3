"""Select products for a promotion and assign products to shelf zones."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    create_map,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from tillwise.errors import SettingError
from tillwise.operators.baskets import product_counts, restricted_to
from tillwise.operators.frames import (
    add_swapped_rows,
    evaluate_once,
    with_row_number,
    union_by_name,
    top_n,
)
from tillwise.operators.pairs import count_within
from tillwise.scratch import (
    materialize_with_count,
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
    spool,
)
from tillwise.sources.tables import inline_table
from tillwise.thresholds import Thresholds


def pick_anchors(baskets: DataFrame, limit: int = 20) -> DataFrame:
    """Select products by greedy maximum coverage: each pick is the product in the most uncovered baskets.

    To avoid one scan per pick, each scan evaluates a speculative sequence of picks and finds the best product
    at every step, assuming the earlier steps are correct. This confirms all steps up to the first
    misprediction and improves the speculative picks for the rest.
    """
    if limit < 1:
        raise SettingError(f"limit is {limit}, but must be at least 1")
    baskets, num_baskets = materialize_with_count(baskets.select("items"), spool)
    picks, speculative_picks, num_covered = [], [], 0
    while len(picks) < limit and num_covered < num_baskets:
        candidates = _top_candidates_per_step(
            baskets, speculative_picks, len(picks), limit
        )
        for step in range(len(picks), min(limit, len(speculative_picks) + 1)):
            name, new_baskets = next(iter(candidates[step].items()))
            num_covered += new_baskets
            picks.append(
                (step + 1, name, new_baskets, num_covered, num_covered / num_baskets)
            )
            if num_covered == num_baskets or speculative_picks[step : step + 1] != [
                name
            ]:
                break
        speculative_picks = _update_speculative_picks(
            [pick[1] for pick in picks], speculative_picks, candidates
        )

    schema = "pick_number bigint, product_name string, new_baskets bigint, reached_baskets bigint, reached_share double"
    return inline_table(baskets.sparkSession, schema, picks)


def arrange_shelves(
    baskets: DataFrame,
    zones: int = 12,
    min_support: float = 0.01,
    min_gain: float = 0.001,
) -> DataFrame:
    """Assign frequent products to equally sized zones so that products bought together share a zone.

    Affinities (pairwise co-occurrence counts) are kept in a sparse table. The initial layout sorts products by their
    nearest neighbours and splits them into zones. Each local search iteration then finds the best swap per zone pair
    and applies those with disjoint zones, until no swap improves the score by more than the fraction ``min_gain``.
    """
    if zones < 1:
        raise SettingError(f"zones is {zones}, but must be at least 1")
    thresholds = Thresholds(min_support)
    baskets, num_baskets = materialize_with_count(baskets.select("items"), spool)
    products, num_products = materialize_with_count(
        product_counts(baskets, thresholds.min_count(num_baskets))
    )
    pairs = count_within(spool(restricted_to(baskets, products.select("product_name"))))
    affinities = spool(
        add_swapped_rows(pairs, ("product_a", "product_b")).toDF(
            "product_name", "other", "affinity"
        )
    )

    sorted_products = with_row_number(
        _with_leaders(products, affinities),
        ["root", "leader", "product_name"],
        "place",
        start=0,
    )
    initial_zone = floor(col("place") * zones / max(num_products, 1)) + 1
    initial_layout = prepare_lookup_table(
        sorted_products.select("product_name", initial_zone.alias("zone"))
    )
    zone_overrides = {}
    while True:
        override_map = create_map(
            *map(lit, itertools.chain.from_iterable(zone_overrides.items()))
        ).cast("map<string, long>")
        layout = initial_layout.withColumn(
            "zone", coalesce(try_element_at(override_map, "product_name"), "zone")
        )
        zone_affinities, metrics = materialize_with_metrics(
            _with_zone_affinities(layout, affinities, zones),
            score=coalesce(F.sum("zone_affinity"), lit(0)),
        )
        swaps = _find_best_swaps(
            zone_affinities, affinities, min_gain * metrics["score"] / 2
        )
        if not swaps:
            return products.join(zone_affinities, "product_name").select(
                "product_name", "freq", "zone", "zone_affinity"
            )
        zone_overrides |= swaps


def _top_candidates_per_step(
    baskets: DataFrame, speculative_picks: list[str], num_confirmed: int, limit: int
) -> list[dict[str, int]]:
    """For each unconfirmed step, rank products by their count of baskets not covered by earlier speculative picks."""
    picks_array = lit(speculative_picks).cast("array<string>")
    steps = transform(
        F.filter("items", lambda name: name.isin(speculative_picks)),
        lambda name: array_position(picks_array, name),
    )
    gains = (
        baskets.withColumn(
            "reached_at", evaluate_once(coalesce(array_min(steps), lit(limit)) - 1)
        )
        .filter(col("reached_at") >= num_confirmed)
        .select("reached_at", explode("items").alias("product_name"))
        .groupBy("reached_at", "product_name")
        .count()
        .withColumn("step", explode(sequence(lit(num_confirmed), "reached_at")))
        .groupBy("step", "product_name")
        .agg(F.sum("count").alias("new_baskets"))
    )
    candidates = [{} for _ in range(limit)]
    top_gains = top_n(gains, limit, [desc("new_baskets"), "product_name"], by=["step"])
    for row in sorted(top_gains.collect(), key=lambda row: row["rank"]):
        candidates[row.step][row.product_name] = row.new_baskets
    return candidates


def _update_speculative_picks(
    confirmed_picks: list[str],
    speculative_picks: list[str],
    candidates: list[dict[str, int]],
) -> list[str]:
    """Extend the confirmed picks with the best unused product for each remaining step.

    A displaced speculative pick remains a candidate for later steps, using its last known gain.
    """
    updated_picks, gains = list(confirmed_picks), {}
    for step, step_gains in enumerate(candidates):
        gains = {
            name: gain
            for name, gain in gains.items()
            if name in speculative_picks[:step]
        } | step_gains
        if step >= len(confirmed_picks):
            updated_picks += sorted(
                gains.keys() - set(updated_picks), key=lambda name: (-gains[name], name)
            )[:1]
    return updated_picks


def _with_leaders(products: DataFrame, affinities: DataFrame) -> DataFrame:
    """Add ``leader``, the more frequent of a product and its nearest neighbour, and ``root``, the leader's leader."""
    product = struct("freq", "product_name")
    neighbour = struct(
        col("other_freq").alias("freq"), col("other").alias("product_name")
    )
    leader = max_by(
        greatest(product, neighbour),
        struct(col("affinity") / sqrt("other_freq"), "other"),
    )
    neighbours = affinities.join(products, "product_name").join(
        products.toDF("other", "other_freq"), "other"
    )
    leaders = materialize(
        neighbours.groupBy("product_name").agg(leader["product_name"].alias("leader"))
    )
    return products.join(leaders, "product_name", "left").join(
        leaders.toDF("leader", "root"), "leader", "left"
    )


def _with_zone_affinities(
    layout: DataFrame, affinities: DataFrame, zones: int
) -> DataFrame:
    """Add each product's total affinity with every zone (``pulls``) and with its assigned zone (``zone_affinity``)."""
    zone_sums = (
        F.sum(when(col("zone") == zone, col("affinity")).otherwise(0))
        for zone in range(1, zones + 1)
    )
    neighbours = affinities.join(layout.toDF("other", "zone"), "other")
    unioned = union_by_name(
        [neighbours, layout.select("product_name", col("zone").alias("own"))]
    )
    zone_affinities = unioned.groupBy("product_name").agg(
        F.max("own").alias("zone"), array(*zone_sums).alias("pulls")
    )
    return zone_affinities.withColumn(
        "zone_affinity", element_at("pulls", col("zone").cast("int"))
    )


def _find_best_swaps(
    zone_affinities: DataFrame, affinities: DataFrame, min_gain: float
) -> dict[str, int]:
    """Return the new zone per product for swaps that gain more than ``min_gain``, with at most one swap per zone.

    At least one of a swap's two moves must gain more than ``min_gain / 2``, so one side of the join is pruned to those.
    """
    moves = zone_affinities.select(
        "product_name", "zone", "zone_affinity", posexplode("pulls")
    ).select(
        "product_name",
        "zone",
        (col("pos") + 1).cast("long").alias("to"),
        col("col") - col("zone_affinity"),
    )
    candidate_moves = moves.toDF("product_name", "zone", "to", "gain").filter(
        2 * col("gain") > min_gain
    )
    swaps = candidate_moves.join(
        moves.toDF("other", "to", "zone", "other_gain"), ["zone", "to"]
    )
    swaps = swaps.filter(col("gain") + col("other_gain") > min_gain)
    net_gain = col("gain") + col("other_gain") - 2 * coalesce("affinity", lit(0))
    improving_swaps = swaps.join(affinities, ["product_name", "other"], "left").filter(
        net_gain > min_gain
    )
    best_swaps = improving_swaps.groupBy("zone", "to").agg(
        F.max(struct(net_gain, "product_name", "other"))
    )
    new_zones = {}
    for from_zone, to_zone, (_, product, other) in sorted(
        best_swaps.collect(), key=lambda row: row[2], reverse=True
    ):
        if {from_zone, to_zone}.isdisjoint(new_zones.values()):
            new_zones |= {product: to_zone, other: from_zone}
    return new_zones
