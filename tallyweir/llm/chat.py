"""Split conversations into training windows within a token budget, using built-in functions.

Prefix sums give each turn's starting token offset. Turns are bucketed by offset into cells, sized
to leave room for the system turn and history. A turn's cell does not depend on where an earlier
window ended, so the cells of an arbitrarily long conversation can be formatted in parallel.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    greatest,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyweir.functions.columns import let, null_to_empty
from tallyweir.llm.chat_template import TURN_END, escape, format_turn_header
from tallyweir.operators.slices import Slices

# The chat template adds three special tokens per turn.
_TEMPLATE_TOKENS = 3
_MAX_TURN_POSITION = (1 << 63) - 1
_TURN_SORT_COLUMNS = ("place", "role", "text")


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per three UTF-8 bytes, rounded up; conservative for ordinary prose."""
    return ceil(octet_length(text) / 3)


def format_conversations(
    turns: DataFrame,
    *,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) as training windows of complete turns.

    Returns (conv_id, first_turn, n_repeated, n_tokens, text, loss_spans). Each turn is new in
    exactly one window; `first_turn` is the zero-based index of the window's first new turn. The new
    turns are preceded by `n_repeated` context turns: the conversation's first turn if it is a
    system turn, plus as many recent turns as fit within the budget, within `history` tokens and
    within half the budget left after the system turn. `loss_spans` holds the zero-based
    (start, end) code point offsets of the new assistant texts; context turns are masked.

    A conversation that fits within `budget` yields one window. Turns are never split, so a window
    exceeds the budget if its only new turn is too long. A system turn that uses the entire budget
    is treated as a regular turn.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are
    broken by role and text. Duplicate rows are separate turns. Rows with a null conv_id form one
    conversation. Other columns are ignored, and empty input yields an empty result.
    """
    if not 0 <= history <= budget // 2 or budget < 1:
        raise ValueError("the budget must be positive, and history at most half of it")
    normalized = turns.select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN_POSITION)).alias("place"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    token_count = (
        count_tokens(col("role")) + count_tokens(col("text")) + _TEMPLATE_TOKENS
    )
    # Cell 0 needs no history, so it is that much wider. The system turn has a negative offset.
    bucketed = (
        _with_prefix_sums(
            normalized.withColumn("tokens", token_count.cast("bigint")), budget
        )
        .selectExpr("*", f"{budget} - zeroifnull(system.tokens) AS room")
        .selectExpr("*", f"least({history}, room DIV 2) AS history")
        .selectExpr("*", "total - tokens - zeroifnull(system.tokens) AS start")
        .selectExpr(
            "*", "greatest(start - history, 0) DIV (room - history) AS own_cell"
        )
    )
    in_next_history = "history > 0 AND start >= (own_cell + 1) * (room - history)"
    cell_expr = (
        f"explode(sequence(own_cell, own_cell + int({in_next_history}))) AS cell"
    )
    turn = _build_turn_struct(
        "count - 1", "own_cell", "start", "tokens", "role", "text"
    )
    cells = (
        bucketed.selectExpr("*", cell_expr)
        .groupBy("conv_id", "cell", "room", "history")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            F.first("system").alias("system"),
        )
    )
    system_turn = _build_turn_struct(
        "0L", "0L", "-system.tokens", "system.tokens", "'system'", "system.text"
    )
    with_system = when(
        expr("cell > 0 AND system IS NOT NULL"), array_prepend("turns", system_turn)
    )
    windows = let(with_system.otherwise(col("turns")), _build_windows)
    return cells.select("conv_id", inline(windows))


def _with_prefix_sums(df: DataFrame, budget: int) -> DataFrame:
    """Add the running turn `count` and token `total`, and the `system` turn to retain, if any."""
    slices = replace(Slices.plan(df, ["conv_id"], ["place"]), order=_TURN_SORT_COLUMNS)
    running_window = (
        slices.within()
        .orderBy(*_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    system_turn = expr(
        f"if(role = 'system' AND tokens < {budget}, struct(tokens, text), NULL)"
    )
    running_cols = {
        "count": F.count("*").over(running_window),
        "total": F.sum("tokens").over(running_window),
        "system": F.first(system_turn).over(running_window),
    }
    sliced = slices.assign(df)
    if not slices.cuts:
        # Cell grouping and downstream per-conversation operations reuse this single shuffle.
        return sliced.repartition("conv_id").withColumns(running_cols)

    summaries = slices.summarize(
        sliced,
        F.count("*").alias("count"),
        F.sum("tokens").alias("total"),
        min_by(system_turn, struct(*_TURN_SORT_COLUMNS)).alias("system"),
    )
    preceding_slices = slices.across().rowsBetween(Window.unboundedPreceding, -1)
    with_offsets = slices.hand_over(
        sliced.withColumns(running_cols),
        summaries,
        count_before=F.sum("count").over(preceding_slices),
        total_before=F.sum("total").over(preceding_slices),
        system_before=F.first("system").over(preceding_slices),
    )
    return with_offsets.withColumns(
        {
            "count": expr("count + coalesce(count_before, 0)"),
            "total": expr("total + coalesce(total_before, 0)"),
            "system": expr("if(count_before IS NULL, system, system_before)"),
        }
    )


def _build_turn_struct(
    index: str, own_cell: str, start: str, tokens: str, role: str, text: str
) -> Column:
    """Build the struct for a turn within a cell. All arguments are SQL expressions."""
    return struct(
        expr(f"{index} AS index"),
        expr(f"{own_cell} AS own_cell"),
        expr(f"{start} AS start"),
        expr(f"{start} + {tokens} AS end"),
        format_turn_header(expr(role)).alias("heading"),
        escape(expr(text)).alias("text"),
        expr(f"{role} = 'assistant' AS is_target"),
    )


def _build_windows(turns: Column) -> Column:
    """Build one window for a cell, or two if its last new turn would overflow the budget."""

    def split_on_overflow(new_turns: Column) -> Column:
        count = size(new_turns)
        last = element_at(new_turns, -1)
        start = greatest(new_turns[0]["start"], lit(0))
        overflows = (last["end"] - start > col("room")) & (last["start"] > start)
        split_groups = array(F.slice(new_turns, 1, count - 1), array(last))
        return when(
            count > 0, when(overflows, split_groups).otherwise(array(new_turns))
        )

    cell_turns = F.filter(turns, lambda turn: turn["own_cell"] == col("cell"))
    return transform(
        let(cell_turns, split_on_overflow),
        lambda new_turns: _build_window(turns, new_turns),
    )


def _build_window(turns: Column, new_turns: Column) -> Column:
    first = new_turns[0]
    last = element_at(new_turns, -1)
    history_start = greatest(first["start"] - col("history"), last["end"] - col("room"))

    def is_context(turn: Column) -> Column:
        is_system = turn["start"] < 0
        is_recent = turn["start"] >= history_start
        return (turn["index"] < first["index"]) & (is_system | is_recent)

    def append_turn(window: Column, turn: Column) -> Column:
        is_new = turn["index"] >= first["index"]
        start = length(window["text"]) + length(turn["heading"])
        span = struct(start.alias("start"), (start + length(turn["text"])).alias("end"))
        loss_spans = when(
            is_new & turn["is_target"], array_append(window["loss_spans"], span)
        )
        return struct(
            window["first_turn"].alias("first_turn"),
            (window["n_repeated"] + (~is_new).cast("int")).alias("n_repeated"),
            (window["n_tokens"] + turn["end"] - turn["start"]).alias("n_tokens"),
            concat(window["text"], turn["heading"], turn["text"], lit(TURN_END)).alias(
                "text"
            ),
            loss_spans.otherwise(window["loss_spans"]).alias("loss_spans"),
        )

    empty_window = struct(
        first["index"].alias("first_turn"),
        lit(0).alias("n_repeated"),
        lit(0).cast("bigint").alias("n_tokens"),
        lit("").alias("text"),
        array().cast("array<struct<start: int, end: int>>").alias("loss_spans"),
    )
    return aggregate(
        concat(F.filter(turns, is_context), new_turns), empty_window, append_turn
    )
