"""Reassemble CSV lines read in separate file blocks into numbered records.

A line's quote state and record number depend on all preceding lines. Both are computed within each
block and then adjusted using one summary row per block, so no task needs more than one block of a
file.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rulefold.functions.csv_text import ends_inside_quotes, split_cells
from rulefold.operators.ordering import collect_in_order
from rulefold.session import materialize

_BLOCK = ["file_id", "block"]


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Parse lines (``file_id``, ``block``, ``position``, ``line``) into ``record_no`` and ``cells``.

    Records are numbered per file, with the header as record 0. A record with an unclosed quote has
    null cells. A record is ``invalid`` if any of its lines is.
    """
    lines = _with_continuation_flag(lines)
    lines = lines.where(F.col("continues") | ~F.col("line").isin("", "\r"))
    record_count = F.count_if(~F.col("continues"))
    record_offset = F.sum("records").over(_block_window()) - F.col("records")
    ends_in_quotes = F.max_by(
        F.expr("if(resets, flips, flips + int(continues)) % 2 = 1"), "position"
    )
    file_window = Window.partitionBy("file_id")
    last_record_no = F.sum("records").over(file_window) - 1
    blocks_df = (
        lines.groupBy(*_BLOCK)
        .agg(record_count.alias("records"), ends_in_quotes.alias("ends_open"))
        .withColumn("earlier", record_offset)
        .withColumn("ends_open", F.max_by("ends_open", "block").over(file_window))
        .withColumn("unclosed", F.when(F.col("ends_open"), last_record_no))
    )
    record_no = F.col("earlier") + record_count.over(_line_window()) - 1
    lines = lines.join(materialize(blocks_df), _BLOCK).withColumn(
        "record_no", record_no
    )
    # An unterminated record may span most of its file; its first line is enough to reject it.
    lines = lines.where("NOT (continues AND record_no <=> unclosed)")

    # Only multiline records, which are rare, need another shuffle.
    is_single_line = F.expr("NOT continues AND flips = 0")
    record_text = F.array_join(
        collect_in_order("line", F.struct("block", "position")), "\n"
    )
    is_invalid = F.bool_or("invalid").alias("invalid")
    multiline_df = (
        lines.where(~is_single_line)
        .groupBy("file_id", "record_no")
        .agg(record_text.alias("line"), is_invalid)
    )
    return (
        multiline_df.unionByName(
            lines.where(is_single_line).select(*multiline_df.columns)
        )
        .withColumn("line", F.regexp_replace("line", r"\r\z", ""))
        .select(
            "file_id", "record_no", "invalid", split_cells(F.col("line")).alias("cells")
        )
    )


def _with_continuation_flag(lines: DataFrame) -> DataFrame:
    """Add ``continues``, which is true if a line starts inside a quoted cell.

    Each line is evaluated from both initial quote states. If both give the same final state, it
    ``resets`` the state to "outside quotes". If it ends inside quotes when starting outside, it
    then ``flips`` the state.
    """
    end_state_from_outside = ends_inside_quotes(F.col("line"))
    end_state_from_inside = ends_inside_quotes(F.concat(F.lit('"'), "line"))
    transitions = {
        "resets": end_state_from_outside == end_state_from_inside,
        "flips": end_state_from_outside.cast("int"),
    }
    lines = materialize(
        _with_quote_state(lines.withColumns(transitions), _line_window())
    )

    # A block's state transition has the same form as a single line's.
    blocks_df = lines.groupBy(*_BLOCK).agg(
        F.bool_or("resets").alias("resets"),
        (F.sum("flips") - F.coalesce(F.max("reset_at"), F.lit(0))).alias("flips"),
    )
    entry_states_df = _with_quote_state(blocks_df, _block_window()).selectExpr(
        *_BLOCK, "state AS entry_state"
    )
    is_continuation = F.expr("(state + if(settled, 0, entry_state)) % 2 = 1")
    return lines.join(materialize(entry_states_df), _BLOCK).withColumn(
        "continues", is_continuation
    )


def _with_quote_state(transitions_df: DataFrame, order: WindowSpec) -> DataFrame:
    """Add ``state``, the number of preceding flips since the last reset. Odd means inside quotes.

    If no reset precedes the row, ``settled`` is false and the caller must add the window's
    initial state.
    """
    preceding_window = order.rowsBetween(Window.unboundedPreceding, -1)
    last_reset = F.max("reset_at").over(preceding_window)
    return (
        transitions_df.withColumn(
            "flipped", F.coalesce(F.sum("flips").over(preceding_window), F.lit(0))
        )
        .withColumn("reset_at", F.when(F.col("resets"), F.col("flipped")))
        .withColumn("settled", last_reset.isNotNull())
        .withColumn("state", F.col("flipped") - F.coalesce(last_reset, F.lit(0)))
    )


def _line_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK).orderBy("position")


def _block_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy("block")
