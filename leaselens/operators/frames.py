"""Statistics over sliding window frames ``(tick - width, tick]`` on a global integer axis.

Spark's unpartitioned sliding windows run in a single task and recompute every frame. Here the cost per
frame is independent of its row count, and rows are never joined to the frames that contain them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.functions.aggregates import SUM, Summary, Values
from leaselens.functions.cells import cols, alias_columns
from leaselens.operators.folding import PLACE, START, STOP, fold_ranges
from leaselens.operators.lookup import LookupTable
from leaselens.operators.ordered import (
    FrameExtent,
    RunningTotal,
    add_row_numbers,
    running_totals,
)
from leaselens.operators.ranks import VALUE, WEIGHT, combine_by_key, value_counts
from leaselens.storage import checkpoint

TICK = "_tick"

_ROLE = "_role"
_ENTERS, _LEAVES, _ASKS = range(3)
_MAX_RADIX = 20


def aggregate_frames(
    frame_ends: DataFrame,
    history: DataFrame,
    width: int,
    summary: Summary,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Compute the aggregates in ``summary`` for the frame ending at each distinct ``TICK`` of ``frame_ends``.

    Folds process the history ordered by tick, then by ``tie_breakers``, then by value.
    """
    if width < 1:
        raise ValueError("A frame must not be empty")
    queries = (
        frame_ends.select(TICK).dropna().distinct().withColumn(_ROLE, F.lit(_ASKS))
    )
    history = history.filter(F.col(TICK).isNotNull())
    rank_dfs = [
        _compute_frame_ranks(queries, history, width, values)
        for values in summary.ordered
    ]
    fold_dfs = (
        [_compute_frame_folds(queries, history, width, summary, tie_breakers)]
        if summary.folding
        else []
    )
    return combine_by_key(
        [_compute_frame_totals(queries, history, width, summary), *rank_dfs, *fold_dfs],
        [TICK],
    )


def _frame_boundary_events(df: DataFrame, width: int) -> DataFrame:
    """Emit two events per row: one at the tick where it enters the sliding frame and one where it leaves."""
    events = df.withColumn(_ROLE, F.explode(F.array(F.lit(_ENTERS), F.lit(_LEAVES))))
    return events.withColumn(
        TICK, F.col(TICK) + F.when(F.col(_ROLE) == _LEAVES, width).otherwise(0)
    )


def _compute_frame_totals(
    queries: DataFrame, history: DataFrame, width: int, summary: Summary
) -> DataFrame:
    """Compute each frame's totals by partitioning the axis into blocks of ``width`` ticks.

    A frame spans the tail of one block and the head of the next. Both are running totals within the
    current block: the head over preceding enter events, and the tail over following leave events.
    No subtraction is needed, so this works for min and max as well as sums.
    """
    tick_totals = history.groupBy(TICK).agg(*summary.totals_of_rows())
    events = _frame_boundary_events(tick_totals, width).unionByName(
        queries, allowMissingColumns=True
    )
    events = events.withColumn(
        "_block", F.col(TICK) - F.pmod(F.col(TICK), F.lit(width))
    )
    partial_totals, frame_totals = {}, {}
    for name, (_, combine) in summary.totals.items():
        partial_totals[f"{name}_head"] = RunningTotal(
            F.when(F.col(_ROLE) == _ENTERS, F.col(name)), combine
        )
        partial_totals[f"{name}_tail"] = RunningTotal(
            F.when(F.col(_ROLE) == _LEAVES, F.col(name)), combine, FrameExtent.AFTER
        )
        frame_totals[name] = combine.pair(F.col(f"{name}_head"), F.col(f"{name}_tail"))
    cumulative_df = running_totals(
        events, [TICK, _ROLE], partial_totals, partition_by=["_block"]
    )
    return cumulative_df.filter(F.col(_ROLE) == _ASKS).select(
        TICK, *alias_columns(frame_totals)
    )


def _compute_frame_folds(
    queries: DataFrame,
    history: DataFrame,
    width: int,
    summary: Summary,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Compute each frame's folds over its row range in the sorted history.

    The range starts at the number of rows that have left the frame and stops at the number that have entered.
    """
    inputs = history.select(
        TICK, *cols(tie_breakers), *alias_columns(summary.folded_cells)
    )
    series = add_row_numbers(inputs, inputs.columns, PLACE).withColumn(
        PLACE, F.col(PLACE) - 1
    )
    events = _frame_boundary_events(series.groupBy(TICK).count(), width).unionByName(
        queries, allowMissingColumns=True
    )
    bounds = {
        name: RunningTotal(
            F.when(F.col(_ROLE) == event_type, F.col("count")).otherwise(0), SUM
        )
        for name, event_type in ((START, _LEAVES), (STOP, _ENTERS))
    }
    frames = checkpoint(
        running_totals(events, [TICK, _ROLE], bounds)
        .filter(F.col(_ROLE) == _ASKS)
        .select(TICK, *bounds)
    )
    results = LookupTable.build(
        fold_ranges(series, frames, summary.folding), list(bounds)
    )
    return results.join(frames, "inner").drop(*bounds)


def _compute_frame_ranks(
    queries: DataFrame, history: DataFrame, width: int, values: Values
) -> DataFrame:
    """Find the value at each requested rank of each frame using radix selection.

    Each value is encoded as its index among the sorted distinct values. Each pass resolves one digit
    of that code, using running counts of the frame's values by current prefix and next digit. The
    number of passes is logarithmic in the number of distinct values.
    """
    counts = checkpoint(value_counts(history, [TICK], values))
    numbered = add_row_numbers(counts.select(VALUE).distinct(), [VALUE], "_code")
    codes = LookupTable.build(numbered.withColumn("_code", F.col("_code") - 1), [VALUE])
    boundary_events = _frame_boundary_events(codes.join(counts, "inner"), width)
    num_distinct = max(codes.table.count(), 2)
    num_digits = math.ceil(math.log(num_distinct, _MAX_RADIX))
    base = next(
        base for base in range(2, num_distinct + 1) if base**num_digits >= num_distinct
    )

    target_ranks = dict(values.picks)
    for name, (start, stop) in values.spans.items():
        target_ranks.update(
            {
                f"{name}_skipped": start - 1,
                f"{name}_last": F.least(stop, values.count) - 1,
            }
        )

    searches = queries.withColumns(
        {"_prefix": F.lit(0).cast("long"), "_sum_below": F.lit(0.0)}
    )
    for digit_index in reversed(range(num_digits)):
        searches = _count_by_digit(
            searches,
            boundary_events,
            base,
            base**digit_index,
            with_sums=bool(values.spans),
        )
        if digit_index == num_digits - 1:
            searches = searches.withColumn(
                values.count_name, F.element_at("_counts", -1)
            )
            searches = searches.select(
                "*",
                F.posexplode(F.array(*target_ranks.values())).alias("_target", "_rank"),
            )
            searches = searches.filter(F.col("_rank").between(0, values.count - 1))
        searches = checkpoint(_choose_digit(searches, base))

    decoded = LookupTable(codes.table, ["_code"], codes.size_bytes).join(
        searches, "inner", on=[F.col("_prefix")]
    )
    cumulative_sum = F.col("_sum_below") + (F.col("_rank") + 1) * F.col(VALUE)

    def select_target(name: str, result: Column) -> Column:
        return F.max(F.when(F.col("_target") == list(target_ranks).index(name), result))

    aggs = {name: select_target(name, F.col(VALUE)) for name in values.picks}
    for name, (start, stop) in values.spans.items():
        skipped_sum = F.coalesce(
            select_target(f"{name}_skipped", cumulative_sum), F.lit(0.0)
        )
        aggs[name] = (
            select_target(
                f"{name}_last",
                F.when(start < F.least(stop, values.count), cumulative_sum),
            )
            - skipped_sum
        )
    return decoded.groupBy(TICK).agg(*alias_columns(aggs))


def _count_by_digit(
    searches: DataFrame,
    boundary_events: DataFrame,
    base: int,
    divisor: int,
    with_sums: bool,
) -> DataFrame:
    """Append cumulative counts (and optionally sums) by next digit for frame values matching each search's prefix."""
    signed_weight = F.when(F.col(_ROLE) == _ENTERS, F.col(WEIGHT)).otherwise(
        -F.col(WEIGHT)
    )
    events = boundary_events.groupBy(
        F.expr(f"_code div {divisor * base}").alias("_prefix"),
        TICK,
        F.expr(f"_code div {divisor} % {base}").alias("_digit"),
    ).agg(
        F.sum(signed_weight).alias("_count"),
        F.sum(signed_weight * F.col(VALUE)).alias("_sum"),
    )
    events = events.withColumn(_ROLE, F.lit(_ENTERS)).unionByName(
        searches, allowMissingColumns=True
    )

    totals = {}
    arrays = {"_sums": F.array().cast("array<double>")}
    for measure in ["_count", "_sum"] if with_sums else ["_count"]:
        digit_totals = {
            f"{measure}{digit}": RunningTotal(
                F.expr(f"if(_digit <= {digit}, {measure}, 0)"), SUM
            )
            for digit in range(base)
        }
        totals.update(digit_totals)
        arrays[f"{measure}s"] = F.array(*digit_totals)
    cumulative_df = running_totals(
        events, [TICK, _ROLE], totals, partition_by=["_prefix"]
    )
    return cumulative_df.filter(F.col(_ROLE) == _ASKS).select(
        *searches.columns, *alias_columns(arrays)
    )


def _choose_digit(searches: DataFrame, base: int) -> DataFrame:
    """Extend each prefix with the digit whose bucket contains the target rank, and make the rank relative to it."""
    with_next_digit = searches.withColumn(
        "_next", F.size(F.filter("_counts", lambda count: count <= F.col("_rank")))
    )

    def get_preceding_total(array_col: str) -> Column:
        return F.coalesce(F.get(array_col, F.col("_next") - 1), F.lit(0))

    return with_next_digit.withColumns(
        {
            "_prefix": F.col("_prefix") * base + F.col("_next"),
            "_rank": F.col("_rank") - get_preceding_total("_counts"),
            "_sum_below": F.col("_sum_below") + get_preceding_total("_sums"),
        }
    ).drop("_next", "_counts", "_sums")
