"""Format conversations as training windows that fit a token budget.

A single shuffle groups turns by conversation, and prefix sums of their token counts determine the window boundaries.
To avoid skew, very long conversations are first split into chunks that can run in separate tasks. Each chunk includes
the earlier turns that its windows may repeat as context.
"""

import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline_outer,
    isnull,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tillwise.errors import SettingError
from tillwise.llm import chat_template
from tillwise.llm.chat_template import ASSISTANT, SYSTEM
from tillwise.llm.columns import make_batch_udf, sanitize_utf8
from tillwise.operators.frames import with_row_number
from tillwise.scratch import materialize_with_count, prepare_lookup_table, spool

# Chunk size in turns. A chunk boundary always ends the current window.
STRETCH_TURNS = 2048

_SPAN = pa.struct({"history": pa.int32(), "start": pa.int32(), "end": pa.int32()})


def format_conversations(
    turns: DataFrame,
    count_tokens: Callable[[Column], Column],
    budget: int = 2048,
    history: int = 512,
    in_order: bool = False,
) -> DataFrame:
    """Build one row per window from ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Each window repeats the conversation's leading system turn, if any, and up to ``history`` tokens of complete
    earlier turns, followed by as many new turns as fit. Each turn is new in exactly one window. Turns are never
    truncated: one that exceeds the budget gets its own window, with only the system turn as context, and that window
    is flagged. A system turn that fills the budget by itself is not repeated, since every window would be unusable.

    Turns are sorted by ``turn`` (nulls last), then role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Empty input produces no
    windows.

    Args:
        in_order: Return each conversation's windows consecutively, in order, in one partition. This requires a second
            shuffle only for conversations with more than ``STRETCH_TURNS`` turns.

    Returns:
        A DataFrame with these columns:

        - ``conv_id``: the conversation ID.
        - ``first_turn``: the zero-based index of the first new turn.
        - ``n_repeated``: the number of context turns before the first new turn.
        - ``text``: the rendered window.
        - ``loss_spans``: the ``start`` and ``end`` code point offsets of each new assistant text.
        - ``n_tokens``: the sum of ``count_tokens`` over the rendered turns.
        - ``over_budget``: whether the window exceeds ``budget``.
    """
    if not 0 <= 2 * history <= budget or budget < 1:
        raise SettingError(
            f"the history can take at most half of a positive budget, not {history} of {budget}"
        )
    entry = struct(
        isnull("turn").alias("last"),
        "turn",
        *(sanitize_utf8(name).alias(name) for name in ("role", "text")),
    )
    entries_df = turns.select(struct("conv_id").alias("conv"), entry.alias("entry"))
    unchunked_df = entries_df.withColumns(
        dict.fromkeys(("place", "begin"), lit(0).cast("long"))
    )
    build_windows = partial(
        _windows, count_tokens=count_tokens, budget=budget, history=history
    )
    long_convs_df, num_long_convs = materialize_with_count(
        entries_df.groupBy("conv").count().filter(col("count") > STRETCH_TURNS)
    )
    if not num_long_convs:
        return build_windows(unchunked_df)
    long_convs_df = prepare_lookup_table(long_convs_df)
    chunk_windows_df = build_windows(
        _chunk_conversations(entries_df.join(long_convs_df, "conv"), history)
    )
    if in_order:
        chunk_windows_df = chunk_windows_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "first_turn"
        )
    return build_windows(unchunked_df.join(long_convs_df, "conv", "anti")).union(
        chunk_windows_df
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new ``turns`` and the ``targets`` covered by its loss spans."""
    turns = chat_template.parse_turns(col("text"))

    def extract_target(span: Column) -> Column:
        return chat_template.unescape_markers(
            substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    new_turns = F.filter(turns, lambda _, index: index >= col("n_repeated"))
    return windows_df.withColumns(
        {"turns": new_turns, "targets": transform("loss_spans", extract_target)}
    )


def _windows(
    rows: DataFrame, count_tokens: Callable[[Column], Column], budget: int, history: int
) -> DataFrame:
    """Build each chunk's windows in order. A short conversation is a single chunk with ``place`` 0 on every row."""
    rows = rows.withColumn(
        "tokens",
        greatest(count_tokens(_render_entry(col("entry"))), lit(1)).cast("long"),
    )
    sorted_turns = sort_array(collect_list(struct("place", "entry", "tokens"))).alias(
        "turns"
    )
    chunks_df = rows.groupBy("conv", "begin").agg(sorted_turns)

    first_turn = col("turns")[0]
    retain_system_turn = (
        (first_turn["entry"]["role"] == SYSTEM)
        & (first_turn["place"] == 0)
        & (first_turn["tokens"] < budget)
    )
    chunks_df = chunks_df.withColumns(
        {
            "retained": retain_system_turn.cast("int"),
            "earlier": size(
                F.filter("turns.place", lambda turn_index: turn_index < col("begin"))
            ),
        }
    )

    def compute_spans(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_iter_window_spans(*row.values(), budget, history))
                for row in batch.to_pylist()
            ],
            pa.list_(_SPAN),
        )

    spans_udf = make_batch_udf(
        compute_spans, "array<struct<history: int, start: int, end: int>>"
    )
    chunks_df = chunks_df.withColumn(
        "spans", spans_udf(struct("turns.tokens", "retained", "earlier"))
    )
    windows_df = chunks_df.select(
        "conv.conv_id", inline_outer(transform("spans", _render_window))
    )
    return windows_df.withColumn("over_budget", col("n_tokens") > budget)


def _chunk_conversations(rows: DataFrame, history: int) -> DataFrame:
    """Add ``place``, the turn's index among its conversation's ``count`` turns, and ``begin``, its chunk's start index.

    Turns are replicated into later chunks that may need them as context. Every turn has at least one token, so an
    overlap of ``history`` turns is enough.
    """
    numbered_df = with_row_number(rows, ["conv", "entry"], "position", store=spool)
    offsets_df = prepare_lookup_table(
        numbered_df.groupBy("conv").agg(F.min("position").alias("first"))
    )
    turn_index = col("position") - col("first")
    last_use_index = least(
        when((turn_index > 0) | (col("entry.role") != SYSTEM), turn_index + history),
        col("count") - 1,
    )
    chunk_starts = sequence(
        turn_index - turn_index % STRETCH_TURNS, last_use_index, lit(STRETCH_TURNS)
    )
    return (
        numbered_df.join(offsets_df, "conv")
        .withColumn("place", turn_index)
        .withColumn("begin", explode(chunk_starts))
    )


def _iter_window_spans(
    tokens: list[int], retained: int, earlier: int, budget: int, history: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each window's history start and new-turn start and end. The first ``earlier`` turns are context only."""
    prefix_sums = [0, *itertools.accumulate(tokens)]
    start = earlier
    while start < len(tokens):
        num_retained = min(retained, start)
        remaining_budget = budget - prefix_sums[num_retained]
        history_start = bisect_left(
            prefix_sums,
            max(
                prefix_sums[start] - history, prefix_sums[start + 1] - remaining_budget
            ),
            num_retained,
            start,
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + remaining_budget)
            - 1,
        )
        yield history_start, start, end
        start = end


def _render_entry(entry: Column) -> Column:
    return chat_template.render_turn(entry["role"], entry["text"])


def _render_window(span: Column) -> Column:
    system_turns = F.slice("turns", 1, least("retained", span["start"]))
    context_turns = concat(
        system_turns,
        F.slice("turns", span["history"] + 1, span["start"] - span["history"]),
    )
    new_turns = F.slice("turns", span["start"] + 1, span["end"] - span["start"])

    def append_turn(window: Column, entry: Column) -> Column:
        text = concat(window["text"], _render_entry(entry))
        start = length(window["text"]) + length(
            chat_template.turn_prefix(entry["role"])
        )
        end = length(text) - length(chat_template.turn_suffix(entry["role"]))
        extended_spans = array_append(
            window["loss_spans"], struct(start.alias("start"), end.alias("end"))
        )
        loss_spans = when(entry["role"] == ASSISTANT, extended_spans).otherwise(
            window["loss_spans"]
        )
        return window.withField("text", text).withField("loss_spans", loss_spans)

    initial_window = struct(
        (col("begin") + span["start"] - col("earlier")).alias("first_turn"),
        size(context_turns).alias("n_repeated"),
        array_join(transform(context_turns["entry"], _render_entry), "").alias("text"),
        array().cast("array<struct<start: int, end: int>>").alias("loss_spans"),
        aggregate(
            concat(context_turns, new_turns)["tokens"],
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        ).alias("n_tokens"),
    )
    return aggregate(new_turns["entry"], initial_window, append_turn)
