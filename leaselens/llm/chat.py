"""Format conversations as training windows within a token budget, using only DataFrame functions.

Each turn is rendered as ``<turn>role<text>content</turn>`` followed by a newline. If a role or text
contains one of these three markers, it is escaped by inserting a backslash after the ``<``. A marker
that already has backslashes there gets one more, so the escaping is reversible.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions.aggregates import MIN, SUM
from leaselens.llm.scratch import checkpoint_for_join
from leaselens.llm.tokens import TokenCounter, estimate_tokens
from leaselens.operators.ordered import RunningTotal, running_totals, window_totals
from leaselens.storage import checkpoint

_OPEN = "<turn>"
_BODY = "<text>"
_CLOSE = "</turn>\n"
_MARKER_TOKENS = 4
_BYTES_PER_TURN = 128
_MARKER_SUFFIX_PATTERN = r"(\\*(?:turn|text|/turn)>)"
_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "opening", "checksum", "row"]


@dataclass(frozen=True)
class ChatFormat:
    """Splits each conversation at turn boundaries into windows of at most ``max_tokens``.

    A leading system turn is repeated at the start of every window. It is followed by up to ``history_turns``
    earlier turns, as long as they fit in the window and within ``history_tokens``, and then by the new turns.
    The loss mask covers only the text of new assistant turns, so each is trained on once. Turns are never
    truncated: an oversized turn gets its own window, whose ``n_tokens`` exceeds the budget.

    Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form one conversation.
    Turns with a null ``turn`` sort last. Ties are broken by role, then by the first 32 characters of the text,
    then by its hash. Duplicate rows are kept as separate turns, extra columns are ignored, and empty input
    produces empty output.

    A conversation of up to ``task_bytes`` is formatted in a single task, so its text is shuffled only once.
    Larger ones are distributed across tasks at the cost of extra stages. Both paths produce the same windows.
    """

    max_tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    count_tokens: TokenCounter = estimate_tokens
    task_bytes: int = 2**23

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or min(self.history_tokens, self.history_turns) < 0:
            raise ValueError(
                "The budget is positive, and the limits of the history are not negative"
            )

    def windows(self, conversations_df: DataFrame) -> DataFrame:
        """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

        The output columns are ``conv_id``, ``first_turn`` (1-based position of the first new turn),
        ``n_repeated`` (number of turns preceding it in the window), ``n_tokens``, the formatted ``text``
        and ``loss_spans`` (offsets in code points).
        """
        role, text = (
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in ("role", "text")
        )
        turns_df = conversations_df.select(
            "conv_id", "turn", role.alias("role"), text.alias("text")
        )
        size_bytes = F.sum(
            F.octet_length("role") + F.octet_length("text") + _BYTES_PER_TURN
        )
        sizes_df = turns_df.groupBy("conv_id").agg(size_bytes.alias("size"))
        large_keys_df = checkpoint_for_join(
            sizes_df.filter(F.col("size") > self.task_bytes).select(
                F.struct("conv_id").alias("key")
            )
        )
        if large_keys_df.isEmpty():
            return self._format_whole(turns_df)
        is_large = F.struct("conv_id") == F.col("key")
        large_windows_df = self._format_spread(
            turns_df.join(large_keys_df, is_large, "left_semi")
        )
        return self._format_whole(
            turns_df.join(large_keys_df, is_large, "left_anti")
        ).union(large_windows_df)

    def _format_whole(self, turns_df: DataFrame) -> DataFrame:
        """Format each conversation in one task, looking ahead to find the windows that repeat each turn."""
        assigned_df = self._place(
            self._measure(turns_df.repartition("conv_id"), F.lit(0)), window_totals
        )
        window_spec = Window.partitionBy("conv_id", "window").orderBy("place")
        window_spec = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        history_start = F.greatest(
            F.max("fits_from").over(window_spec), F.col("start") - self.history_tokens
        )
        window_header = F.when(
            F.col("place") == F.min("place").over(window_spec),
            F.struct("window", history_start.alias("from")),
        )

        conversation_spec = Window.partitionBy("conv_id").orderBy("window", "place")
        is_system = (F.col("place") == 1) & (F.col("role") == "system")
        turn = F.struct("place", "role", "text", "tokens")
        context_df = assigned_df.withColumn("opened", window_header).withColumns(
            {
                "ahead": F.collect_list("opened").over(
                    conversation_spec.rowsBetween(0, self.history_turns)
                ),
                "system": F.first(F.when(is_system, turn)).over(
                    conversation_spec.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )

        def make_entry(window: Column, turn_struct: Column, is_new: bool) -> Column:
            return F.struct(
                window.alias("window"),
                turn_struct.alias("used"),
                F.lit(is_new).alias("is_new"),
            )

        def is_history_for(header: Column) -> Column:
            return (
                ~is_system
                & (header["window"] > F.col("window"))
                & (header["from"] <= F.col("start"))
            )

        history_entries = F.transform(
            F.filter("ahead", is_history_for),
            lambda header: make_entry(header["window"], turn, False),
        )
        system_turn = F.when(F.col("opened").isNotNull(), F.col("system"))
        current_entries = F.array(
            make_entry(F.col("window"), turn, True),
            make_entry(F.col("window"), system_turn, False),
        )
        entries_df = context_df.select(
            "conv_id", F.inline(F.concat(current_entries, history_entries))
        ).dropna(subset="used")
        return _render_windows(
            entries_df.select("conv_id", "window", "is_new", "used.*")
        )

    def _format_spread(self, turns_df: DataFrame) -> DataFrame:
        """Assign windows without the text column, so no task has to hold a conversation's text beyond one window."""
        turns_df = checkpoint(self._measure(turns_df, F.monotonically_increasing_id()))
        assigned_df = self._place(turns_df.drop("text"), running_totals).withColumn(
            "conversation", F.struct("conv_id")
        )
        assigned_df = checkpoint(
            assigned_df.select(
                "conversation",
                "row",
                "place",
                "start",
                "window",
                "fits_from",
                "system_row",
            )
        )
        return _render_windows(self._uses(assigned_df).join(turns_df, "row"))

    def _measure(self, turns_df: DataFrame, row_id: Column) -> DataFrame:
        """Escape each turn, count its tokens and add the sort keys, with ``row_id`` as the final tiebreaker."""
        return turns_df.withColumns(
            {name: escape(F.col(name)) for name in ("role", "text")}
        ).withColumns(
            {
                "tokens": self.count_tokens(F.col("role"))
                + self.count_tokens(F.col("text"))
                + _MARKER_TOKENS,
                "is_unnumbered": F.col("turn").isNull(),
                "opening": F.substring("text", 1, 32),
                "checksum": F.xxhash64("text"),
                "row": row_id,
            }
        )

    def _place(
        self, turns_df: DataFrame, add_totals: Callable[..., DataFrame]
    ) -> DataFrame:
        """Compute each turn's token range after the system turn, and assign the window in which it is new.

        Window k starts at token offset k * stride. A turn is assigned to the first window that contains
        its end. If the turn starts before that window, it gets an extra window immediately before it.
        """
        running_aggs = {
            "place": RunningTotal(F.lit(1), SUM),
            "through": RunningTotal(F.col("tokens"), SUM),
            "first": RunningTotal(F.struct(*_TURN_SORT_COLUMNS, "tokens"), MIN),
        }
        has_system = F.col("first.role") == "system"
        system_tokens = F.when(has_system, F.col("first.tokens")).otherwise(0)
        capacity = F.greatest(self.max_tokens - system_tokens, F.lit(1))
        overlap = F.least(F.lit(self.history_tokens), F.floor(capacity / 2))
        stop = F.col("through") - system_tokens
        start = F.greatest(stop - F.col("tokens"), F.lit(0))
        window_index = F.greatest(
            F.floor((stop - 1 - overlap) / (capacity - overlap)), F.lit(0)
        )
        return add_totals(
            turns_df, _TURN_SORT_COLUMNS, running_aggs, ["conv_id"]
        ).select(
            *turns_df.columns,
            "place",
            start.alias("start"),
            (
                2 * window_index
                - (start < window_index * (capacity - overlap)).cast("int")
            ).alias("window"),
            (stop - capacity).alias("fits_from"),
            F.when(has_system, F.col("first.row")).alias("system_row"),
        )

    def _uses(self, assigned_df: DataFrame) -> DataFrame:
        """Return one row per occurrence of a turn in a window: as a new, history or repeated system turn."""
        windows_df = assigned_df.groupBy("conversation", "window", "system_row").agg(
            F.min("place").alias("first_place"),
            F.greatest(F.max("fits_from"), F.min("start") - self.history_tokens).alias(
                "history_from"
            ),
        )
        later_windows_df = windows_df.filter(F.col("first_place") > 1)
        lags = F.lit(list(range(1, self.history_turns + 1))).cast("array<int>")
        candidates_df = later_windows_df.withColumn(
            "place",
            F.explode(F.transform(lags, lambda lag: F.col("first_place") - lag)),
        )
        dialogue_df = assigned_df.filter(
            ~F.col("row").eqNullSafe(F.col("system_row"))
        ).drop("window", "system_row")
        history_df = candidates_df.join(dialogue_df, ["conversation", "place"]).filter(
            F.col("start") >= F.col("history_from")
        )
        system_df = later_windows_df.select(
            F.col("system_row").alias("row"), "window", F.lit(1).alias("place")
        ).dropna()

        repeated_df = (
            history_df.select(system_df.columns)
            .union(system_df)
            .withColumn("is_new", F.lit(False))
        )
        return (
            assigned_df.select(system_df.columns)
            .withColumn("is_new", F.lit(True))
            .union(repeated_df)
        )


def escape(text: Column) -> Column:
    """Escape any chat template markers in the text."""
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def parse_turns(formatted_text: Column) -> Column:
    """Parse a window's text into an array of ``role`` and ``text`` structs."""

    def parse_turn(block: Column) -> Column:
        role = F.substring_index(F.substring_index(block, _BODY, 1), _OPEN, -1)
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(block, _BODY, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted_text, _CLOSE), ""), parse_turn)


def extract_loss_texts(formatted_text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    span_texts = F.transform(
        loss_spans,
        lambda span: formatted_text.substr(
            span["start"] + 1, span["stop"] - span["start"]
        ),
    )
    return F.transform(span_texts, unescape)


def _render_windows(entries_df: DataFrame) -> DataFrame:
    block = F.concat(F.lit(_OPEN), "role", F.lit(_BODY), "text", F.lit(_CLOSE))
    window_spec = Window.partitionBy("conv_id", "window").orderBy("place")
    offsets_df = entries_df.withColumn(
        "stop", F.sum(F.length(block)).over(window_spec) - len(_CLOSE)
    )
    span = F.struct((F.col("stop") - F.length("text")).alias("start"), "stop")
    is_target = F.col("is_new") & (F.col("role") == "assistant")
    windows_df = offsets_df.groupBy("conv_id", "window").agg(
        F.min(F.when(F.col("is_new"), F.col("place"))).alias("first_turn"),
        F.count_if(~F.col("is_new")).alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", block.alias("block"))))[
                "block"
            ],
            "",
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(is_target, span))).alias("loss_spans"),
    )
    return windows_df.drop("window")
