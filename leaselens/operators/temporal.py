"""Rolling, trailing and as-of features over a single global time series.

These operators need no partition key and never send the whole series, a day or a timestamp to a single
task. Time columns are timestamps without time zone; a null timestamp matches nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leaselens.functions.aggregates import MAX, SUM, Stats, Summary, Values
from leaselens.functions.cells import col, cols, nan_as_null
from leaselens.functions.times import epoch_micros, duration_micros
from leaselens.operators.frames import TICK, aggregate_frames
from leaselens.operators.lookup import LookupTable
from leaselens.operators.ordered import (
    FrameExtent,
    RunningTotal,
    add_row_numbers,
    running_totals,
)
from leaselens.operators.ranks import attach_group_stats
from leaselens.operators.tables import union_with_source_flag

_ROWS_PER_BLOCK = 4096
_MAX_DIRECT_FRAME_ROWS = 256


def rolling_by_rows(
    df: DataFrame,
    order_by: Sequence[str],
    window_size: int,
    stats: Stats,
    position: str | None = None,
) -> DataFrame:
    """Append rolling statistics over each row and the ``window_size - 1`` preceding rows, counting rows with missing values.

    Short frames are evaluated in blocks of consecutive rows, each overlapping the end of the
    previous block. Long frames and Python folds use plans whose cost does not grow with the frame size.
    ``position`` names an optional output column for the row number.
    """
    if window_size < 1:
        raise ValueError("A frame holds at least one row")
    summary = Summary(stats, df.schema)
    row_number = F.col(TICK)
    numbered_df = add_row_numbers(df, order_by, TICK).withColumns(
        {position: row_number} if position else {}
    )
    if window_size > _MAX_DIRECT_FRAME_ROWS or summary.folding:
        lookup = LookupTable.build(
            aggregate_frames(numbered_df, numbered_df, window_size, summary), [TICK]
        )
        return attach_group_stats(numbered_df, [row_number], lookup, summary)

    block_id = F.floor(row_number / _ROWS_PER_BLOCK)
    target_blocks = F.sequence(
        block_id, F.floor((row_number + window_size - 1) / _ROWS_PER_BLOCK)
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(row_number)
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    windowed_df = numbered_df.withColumn(
        "_block", F.explode(target_blocks)
    ).withColumns(
        {
            name: total.combine.many(total.term).over(window)
            for name, total in summary.totals.items()
        }
    )
    for values in summary.ordered:
        windowed_df = _compute_short_frame_rank_stats(windowed_df, window, values)
    result_df = windowed_df.filter(F.col("_block") == block_id).withColumns(
        summary.results
    )
    return result_df.select(*cols(dict.fromkeys([*numbered_df.columns, *stats]))).drop(
        TICK
    )


def rolling_by_time(
    df: DataFrame, time_col: str, duration: timedelta, stats: Stats
) -> DataFrame:
    """Append statistics over ``(t - duration, t]`` for each row's timestamp ``t``, including all ties."""
    return trailing_stats(df, df, time_col, duration, stats, include_end=True)


def trailing_stats(
    df: DataFrame,
    history_df: DataFrame,
    time_col: str,
    duration: timedelta,
    stats: Stats,
    *,
    include_end: bool = False,
    tie_break: Sequence[str] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Append statistics of the history in the open interval ``(t - duration, t)`` for each row's timestamp ``t``.

    ``tie_break`` orders history rows with equal timestamps for fold aggregates. ``census`` is an optional
    DataFrame with the same timestamps as ``df`` that is cheaper to scan.
    """
    summary = Summary(stats, history_df.schema)
    end_offset = 0 if include_end else 1
    time_micros = epoch_micros(col(time_col))
    frame_ends_df = (df if census is None else census).select(
        (time_micros - end_offset).alias(TICK)
    )
    stats_df = aggregate_frames(
        frame_ends_df,
        history_df.withColumn(TICK, time_micros),
        duration_micros(duration) - end_offset,
        summary,
        tie_break,
    )
    return attach_group_stats(
        df,
        [time_micros - end_offset],
        LookupTable.build(stats_df, [TICK]),
        summary,
        census,
    )


def rolling_with_history(
    df: DataFrame,
    history_df: DataFrame,
    time_col: str,
    tie_break: Sequence[str],
    window_size: int,
    stats: Stats,
) -> DataFrame:
    """Compute rolling statistics over the union of ``history_df`` and ``df``, returning only the rows of ``df``.

    History rows sort first on equal timestamps. Rows with a null timestamp get null statistics.
    """
    required_cols = dict.fromkeys(
        [time_col, *tie_break, *[stat.column for stat in stats.values()]]
    )
    series_df = union_with_source_flag(
        df, history_df.select(*cols(required_cols)), "_is_asked"
    ).filter(col(time_col).isNotNull())
    rolling_df = (
        rolling_by_rows(
            series_df, [time_col, "_is_asked", *tie_break], window_size, stats
        )
        .filter("_is_asked")
        .drop("_is_asked")
    )
    return rolling_df.unionByName(
        df.filter(col(time_col).isNull()), allowMissingColumns=True
    )


def forward_fill(
    df: DataFrame, order_by: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Forward-fill missing values with no limit on gap size. ``columns`` maps output names to source columns."""
    latest_values = {}
    for name, source in columns.items():
        value = nan_as_null(df.schema[source])
        entry = F.when(
            value.isNotNull(), F.struct(*cols(order_by), value.alias("_filled"))
        )
        latest_values[f"_latest_{name}"] = RunningTotal(entry, MAX)
    filled_cols = {name: col(f"_latest_{name}")["_filled"] for name in columns}
    return (
        running_totals(df, order_by, latest_values)
        .withColumns(filled_cols)
        .drop(*latest_values)
    )


def deduplicate_by_timestamp(
    history_df: DataFrame,
    time_col: str,
    columns: Mapping[str, str],
    tie_break: Sequence[str],
) -> DataFrame:
    """Keep the row with the greatest ``tie_break`` per timestamp. ``columns`` maps output names to source columns."""
    payload = F.struct(*[col(source).alias(name) for name, source in columns.items()])
    latest = F.max(F.struct(*cols(tie_break), payload.alias("_payload")))["_payload"]
    return (
        history_df.filter(col(time_col).isNotNull())
        .groupBy(col(time_col))
        .agg(latest.alias("_last"))
        .select(col(time_col), "_last.*")
    )


def asof_join(
    df: DataFrame,
    history_df: DataFrame,
    time_col: str,
    columns: Mapping[str, str],
    tie_break: Sequence[str] = (),
    *,
    strict: bool = False,
    census: DataFrame | None = None,
) -> DataFrame:
    """Append columns of the latest history row at or before each row's timestamp, or before it if ``strict``.

    The lookback is unbounded. Ties resolve to the history row with the greatest ``tie_break``. ``census``
    is an optional DataFrame with the same timestamps as ``df`` that is cheaper to scan.
    """
    deduped_df = deduplicate_by_timestamp(history_df, time_col, columns, tie_break)
    deduped_df = deduped_df.select(
        col(time_col),
        F.lit(False).alias("_asks"),
        F.struct(*cols(deduped_df.columns)).alias("_known"),
    )
    query_times_df = (
        (df if census is None else census)
        .select(col(time_col))
        .dropna()
        .distinct()
        .withColumn("_asks", F.lit(True))
    )
    events_df = deduped_df.unionByName(
        query_times_df, allowMissingColumns=True
    ).withColumn("_turn", F.col("_asks") != strict)
    matched_df = running_totals(
        events_df,
        [time_col, "_turn"],
        {"_match": RunningTotal(F.col("_known"), MAX, FrameExtent.BEFORE)},
    )
    lookup_df = matched_df.filter("_asks").select(
        col(time_col), *[F.col("_match")[name].alias(name) for name in columns]
    )
    return LookupTable.build(lookup_df, [time_col]).join(
        df.drop(*columns), census=census
    )


def _compute_short_frame_rank_stats(
    df: DataFrame, window: WindowSpec, values: Values
) -> DataFrame:
    """Compute order statistics by collecting and sorting the values of each bounded window frame."""
    frame_values = F.col("_contents")

    def sum_rank_range(start: Column, stop: Column) -> Column:
        values_in_range = F.filter(
            frame_values, lambda _, rank: (start <= rank) & (rank < stop)
        )
        return F.aggregate(values_in_range, F.lit(None).cast("double"), SUM.pair)

    rank_stats = {
        **{
            name: F.get(frame_values, rank.cast("int"))
            for name, rank in values.picks.items()
        },
        **{
            name: sum_rank_range(*rank_range)
            for name, rank_range in values.spans.items()
        },
    }
    sorted_values = F.sort_array(
        F.collect_list(values.cell.cast("double")).over(window)
    )
    return df.withColumn("_contents", sorted_values).withColumns(rank_stats)
