"""Learn probabilistic automata for string formats with ALERGIA state merging (Carrasco and Oncina, 1994).

Spark aggregates the prefix tree counts. The tree branches on character classes, since random strings do not share
long literal prefixes, while each state counts the literal characters that follow it. A fixed prefix therefore keeps
its own states, and a random suffix collapses into a loop. At ``TREE_DEPTH`` a branch ends in a self-looping state that
counts all remaining characters, so strings of any length are supported.
"""

import bisect
import math
import string
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    least,
    lit,
    median,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    substring,
    translate,
    when,
    xxhash64,
)

from tillwise.scratch import prepare_lookup_table

TREE_DEPTH = 200

# Characters and their classes, matched by position. Any other character is its own class.
_CHARS = string.digits + string.ascii_lowercase + string.ascii_uppercase
_CHAR_CLASSES = "0" * 10 + "a" * 26 + "A" * 26
_CHAR_TO_CLASS = str.maketrans(_CHARS, _CHAR_CLASSES)

_END_SYMBOL = "\0"
_ALPHABET_SIZE = 128
# Additive smoothing: the pseudocount added to every symbol in each state.
_SMOOTHING = 0.01
# A string's likelihood is halved for each character of difference from the nearest observed length.
_LENGTH_PENALTY = math.log(0.5)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with a log-probability and a target state for each state and ASCII character.

    ``lengths`` holds the sorted lengths of all observed values. ``usual`` is the per-character log-likelihood,
    averaged over the training examples.
    """

    log_probs: list[list[float]]
    targets: list[list[int]]
    lengths: list[int]
    usual: float

    def log_likelihood(self, value: str) -> float:
        """Return the log-likelihood of emitting this ASCII string followed by the end symbol."""
        state, total = 0, 0.0
        for symbol in (value + _END_SYMBOL).encode():
            total += self.log_probs[state][symbol]
            state = self.targets[state][symbol]
        return total

    def length_term(self, length: int) -> float:
        """Return the log-likelihood penalty for a length: 0 if observed, more negative the further from one that was."""
        index = bisect.bisect(self.lengths, length)
        return _LENGTH_PENALTY * min(
            abs(length - observed)
            for observed in self.lengths[max(index - 1, 0) : index + 1]
        )


@dataclass(eq=False)
class _State:
    """A prefix tree state. ``follows`` holds next-symbol counts; ``shares`` normalizes them to total 1 per example."""

    follows: Counter = field(default_factory=Counter)
    shares: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def infer_automata(
    values_df: DataFrame, max_examples: int, significance: float = 0.01
) -> dict[str, Automaton]:
    """Infer one automaton per ``kind`` from its distinct ASCII ``value`` rows.

    Lengths are collected from all rows. States are fitted on a hash-based sample of up to about ``max_examples`` rows
    per kind. Two states merge unless Hoeffding's test distinguishes them, or any of their successors, at
    ``significance``.
    """
    distinct_lengths = sort_array(collect_set(F.length("value"))).alias("lengths")
    median_length = median(F.length("value")).alias("median")
    kind_stats_df = prepare_lookup_table(
        values_df.groupBy("kind").agg(
            F.count("*").alias("count"), distinct_lengths, median_length
        )
    )
    examples_df = values_df.join(kind_stats_df, "kind").filter(
        pmod(xxhash64("value"), "count") < max_examples
    )
    trees: dict[str, dict[str, _State]] = defaultdict(lambda: defaultdict(_State))
    for kind, path, symbol, weight, share in sorted(
        _build_prefix_tree(examples_df).collect()
    ):
        state = trees[kind][path]
        state.follows[symbol], state.shares[symbol] = weight, share
        if path:
            trees[kind][path[:-1]].children[path[-1]] = state
    lengths_by_kind = dict(kind_stats_df.select("kind", "lengths").collect())
    return {
        kind: _build_automaton(states[""], lengths_by_kind[kind], significance)
        for kind, states in trees.items()
    }


def _build_prefix_tree(examples_df: DataFrame) -> DataFrame:
    """Aggregate weights and shares by kind, character-class path and next symbol.

    A value longer than ``TREE_DEPTH`` is capped at the total weight of a ``median``-length value, so that an outlier
    cannot dominate the counts. Sums use decimals to make the result independent of row order.
    """
    class_prefix = translate(
        substring("value", 1, TREE_DEPTH), _CHARS, _CHAR_CLASSES
    ).alias("head")
    length = F.length("value")
    weight = (
        when(length > TREE_DEPTH, least("median", length) / length)
        .otherwise(1)
        .alias("weight")
    )
    chunks = regexp_extract_all(
        concat("value", lit(_END_SYMBOL)), lit(f"(?s).{{1,{TREE_DEPTH}}}"), 0
    )
    weighted_df = examples_df.select(
        "kind",
        class_prefix,
        weight,
        (1 / (length + 1)).alias("share"),
        chunks.alias("pieces"),
    )
    chunks_df = weighted_df.select(
        "*", posexplode("pieces").alias("number", "piece")
    ).drop("pieces")
    symbols_df = chunks_df.select(
        "*",
        posexplode(regexp_extract_all("piece", lit("(?s)."), 0)).alias(
            "depth", "symbol"
        ),
    )
    path = when(col("number") > 0, col("head")).otherwise(F.left("head", "depth"))
    totals = (
        F.sum(col(col_name).cast("decimal(18, 15)")).cast("double")
        for col_name in ("weight", "share")
    )
    return symbols_df.groupBy("kind", path, "symbol").agg(*totals)


def _build_automaton(
    root: _State, lengths: list[int], significance: float
) -> Automaton:
    states = _merge_states(root, significance)
    state_ids = {state: index for index, state in enumerate(states)}
    symbols = [chr(code) for code in range(_ALPHABET_SIZE)]
    counts = np.array(
        [[state.follows[symbol] for symbol in symbols] for state in states]
    )
    log_probs = np.log(
        (counts + _SMOOTHING) / (counts + _SMOOTHING).sum(axis=1, keepdims=True)
    )
    char_classes = [symbol.translate(_CHAR_TO_CLASS) for symbol in symbols]
    targets = [
        [
            state_ids[state.children.get(char_class, state)]
            for char_class in char_classes
        ]
        for state in states
    ]
    mean_log_prob = float(
        np.average(
            log_probs,
            weights=[[state.shares[symbol] for symbol in symbols] for state in states],
        )
    )
    return Automaton(log_probs.tolist(), targets, lengths, mean_log_prob)


def _merge_states(root: _State, significance: float) -> list[_State]:
    """Run red-blue state merging and return the retained (red) states.

    Each step merges the most frequent fringe state into the closest compatible red state, or promotes it to red.
    """
    red_states = {root: None}
    while fringe := [
        (state, label)
        for state in red_states
        for label, child in state.children.items()
        if child not in red_states
    ]:
        parent, label = max(
            fringe, key=lambda edge: edge[0].children[edge[1]].follows.total()
        )
        child = parent.children[label]
        compatible = [
            state for state in red_states if _are_compatible(state, child, significance)
        ]
        if compatible:
            parent.children[label] = min(
                compatible,
                key=lambda state: sum(
                    _frequency_differences(state.follows, child.follows)
                ),
            )
            _fold_subtree(parent.children[label], child)
        else:
            red_states[child] = None
    return list(red_states)


def _are_compatible(left: _State, right: _State, significance: float) -> bool:
    bound = math.sqrt(math.log(2 / significance) / 2) * (
        left.follows.total() ** -0.5 + right.follows.total() ** -0.5
    )
    if bound >= 1:
        return True
    diffs = _frequency_differences(
        left.follows, right.follows
    ) + _frequency_differences(
        _count_by_class(left.follows), _count_by_class(right.follows)
    )
    successors = (
        (left.children[label], child)
        for label, child in right.children.items()
        if label in left.children
    )
    return max(diffs) <= bound and all(
        _are_compatible(*pair, significance) for pair in successors
    )


def _count_by_class(symbol_counts: Counter) -> Counter:
    class_counts = Counter()
    for symbol, count in symbol_counts.items():
        class_counts[symbol.translate(_CHAR_TO_CLASS)] += count
    return class_counts


def _frequency_differences(left: Counter, right: Counter) -> list[float]:
    left_total = left.total()
    right_total = right.total()
    return [
        abs(left[symbol] / left_total - right[symbol] / right_total)
        for symbol in left | right
    ]


def _fold_subtree(target: _State, source: _State) -> None:
    target.follows.update(source.follows)
    target.shares.update(source.shares)
    for label, child in source.children.items():
        if target.children.setdefault(label, child) is not child:
            _fold_subtree(target.children[label], child)
