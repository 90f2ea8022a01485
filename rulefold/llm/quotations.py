"""Reconstruct email or forum threads from quoted text, and strip the quotes from each message.

Each message is split by quote level into original and quoted text. Both are split into passages and
hashed after normalising case and whitespace, so re-wrapped or shortened quotes still match. Each
quoted passage is joined to its source: the latest earlier message that has it as original text. A
message's parent is the source it quotes most at the shallowest level that can be traced.

Most replies quote in full and are resolved by a single hash; only the rest are matched sentence by
sentence. Texts are parsed before any shuffle, and only ids and hashes are sorted and linked.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rulefold.functions.text import quoted
from rulefold.llm.corpus import materialize_step, clean_text_column
from rulefold.operators.ordering import with_ordinal
from rulefold.operators.relational import broadcast_if_small, union_all
from rulefold.session import release

_QUOTE_MARKS = re.compile(r"(?:[ \t]*+>)*+")
# Matches the end of an email client's attribution line in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"(?:wrote|writes|schrieb\b.{0,200}|a écrit|escribió)\s?:\s*$"
)
_SENTENCE_BREAK = re.compile(r"(?<=[.!?]) ")
_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "hash": pa.int64(), "size": pa.int32(), "whole": "bool"}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"text": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)


def link_quotations(
    messages: DataFrame,
    order_by: Sequence[str] = ("sent_at",),
    min_overlap: float = 0.5,
    block_messages: int = 100_000,
) -> DataFrame:
    """Assign each message to a conversation, returning one row per message.

    The output has ``conversation_id`` (the global ordinal of the root message), ``turn`` (0-based
    in send order, so a reply follows its parent), ``depth`` (distance from the root),
    ``message_id``, ``reply_to``, ``role`` and ``text`` with quotes and attribution lines removed.

    A message with no traceable quote, including a null or empty one, starts a new conversation.
    Duplicate rows and rows with null ids remain separate messages. Nulls in ``order_by`` sort
    first, and ties are broken by id, role and text hash. Other columns are ignored, and empty input
    gives empty output.

    Args:
        messages: DataFrame with ``message_id``, ``role``, ``text`` and the ``order_by`` columns.
        order_by: Columns that sort the messages by send time.
        min_overlap: Minimum fraction of a level's quoted text that must come from one message for
            it to be linked as the parent.
        block_messages: Number of messages per block when matching passages and following replies.
            Bounds the task size without affecting the result.
    """
    parsed = materialize_step(_parse_messages(messages, order_by), compression="zstd")
    sort_keys = ["sent", "message_id", "role", "tie", "row"]
    numbered = with_ordinal(parsed.drop("text", "passages"), "number", sort_keys)
    full_quote_links = materialize_step(_link_by_full_quotes(numbered, block_messages))
    links = full_quote_links.where("parent IS NOT NULL").select("number", "parent")
    if not (
        unresolved := full_quote_links.where("parent IS NULL").select("row", "number")
    ).isEmpty():
        passages = _select_passages_to_trace(parsed, numbered, unresolved)
        links = links.union(
            materialize_step(
                _link_by_quote_overlap(passages, min_overlap, block_messages)
            )
        )

    parents = numbered.selectExpr("number AS parent", "message_id AS reply_to")
    threaded = (
        numbered.join(links.join(parents, "parent"), "number", "left")
        .join(_find_thread_roots(links, block_messages), "number", "left")
        .withColumns(
            {
                "conversation_id": F.nvl("root", "number"),
                "depth": F.expr("nvl(depth, 0)"),
            }
        )
        .select("row", "number", "conversation_id", "depth", "reply_to")
    )
    thread_positions = with_ordinal(
        threaded, "turn", ["number"], within=["conversation_id"]
    )
    thread_positions = materialize_step(thread_positions.drop("number"))
    release(full_quote_links)
    return parsed.join(broadcast_if_small(thread_positions), "row").select(
        "conversation_id", "turn", "depth", "message_id", "reply_to", "role", "text"
    )


def parse_message(text: str) -> tuple[str, list[tuple]]:
    """Return a message's unquoted text and its hashed passages by quote level (0 is unquoted)."""
    unquoted_blocks, passages = [], set()
    for level, lines in _split_quote_blocks(text):
        if level == 0:
            unquoted_blocks.append("\n".join(lines))
        paragraphs = [
            " ".join(" ".join(paragraph).casefold().split())
            for is_nonblank, paragraph in groupby(
                lines, lambda line: bool(line.strip())
            )
            if is_nonblank
        ]
        sentences = [
            part
            for paragraph in paragraphs
            for part in _SENTENCE_BREAK.split(paragraph)
        ]
        for passage, is_whole_block in [
            (" ".join(paragraphs), True),
            *((s, False) for s in sentences),
        ]:
            digest = xxhash.xxh64_intdigest(passage.encode()) >> 1
            passages.add((level, digest, len(passage), is_whole_block))
    return "\n".join(unquoted_blocks), sorted(passages)


def _split_quote_blocks(text: str) -> Iterator[tuple[int, list[str]]]:
    """Yield runs of lines at one quote level, without markers, outer blank lines or attributions."""
    prefixed_lines = [
        (_QUOTE_MARKS.match(line)[0], line) for line in re.split(r"\r?\n", text)
    ]
    runs = [
        (level, _trim_blank_lines([line[len(prefix) :] for prefix, line in run]))
        for level, run in groupby(prefixed_lines, lambda entry: entry[0].count(">"))
    ]
    runs = [(level, lines) for level, lines in runs if lines]
    for (level, lines), (next_level, _) in zip(runs, [*runs[1:], (0, [])]):
        if next_level > level and _ATTRIBUTION.search(lines[-1]):
            lines = _trim_blank_lines(lines[:-1])
        if lines:
            yield level, lines


def _trim_blank_lines(lines: list[str]) -> list[str]:
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    return (
        lines[nonblank_indices[0] : nonblank_indices[-1] + 1]
        if nonblank_indices
        else []
    )


def _parse_messages(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Parse each message into its unquoted ``text`` and its ``passages``, and assign a ``row`` id.

    The id is stable only once the result is materialized. ``own_blocks`` has a hash for each run of
    unquoted lines, and ``nearest_quotes`` has one for each run at the shallowest quote level.
    """

    @F.arrow_udf(from_arrow_type(_PARSED_MESSAGE_TYPE))
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parse_message(text) for text in texts.to_pylist()], _PARSED_MESSAGE_TYPE
        )

    def get_block_hashes(level_expr: str) -> Column:
        return F.expr(f"filter(blocks, block -> block.level = {level_expr}).hash")

    return (
        messages.select(
            F.struct([F.col(quoted(column)) for column in order_by]).alias("sent"),
            "message_id",
            "role",
            F.xxhash64(clean_text_column()).alias("tie"),
            parse(clean_text_column()).alias("parsed"),
        )
        .select("*", "parsed.*", F.monotonically_increasing_id().alias("row"))
        .withColumn("blocks", F.expr("filter(passages, passage -> passage.whole)"))
        .withColumn("shallowest", F.expr("array_min(array_remove(blocks.level, 0))"))
        .withColumns(
            {
                "own_blocks": get_block_hashes("0"),
                "nearest_quotes": get_block_hashes("shallowest"),
            }
        )
        .drop("parsed", "blocks", "shallowest")
    )


def _link_by_full_quotes(numbered: DataFrame, block_messages: int) -> DataFrame:
    """Return messages with quotes, setting ``parent`` if the nearest quote is one matched block."""
    quote_count = F.size("nearest_quotes")
    sources = numbered.selectExpr("number", "0 AS level", "explode(own_blocks) AS hash")
    quotes = numbered.where(quote_count == 1)
    quotes = quotes.selectExpr(
        "row", "number", "1 AS level", "nearest_quotes[0] AS hash"
    )
    traced = _trace_passage_sources(
        union_all([sources, quotes]), block_messages
    ).select("row", "number", "parent")
    return union_all([traced, numbered.where(quote_count > 1).select("row", "number")])


def _select_passages_to_trace(
    parsed: DataFrame, numbered: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Return the passages quoted by ``unresolved`` messages and all their unquoted occurrences."""
    passages = parsed.selectExpr("row", "inline(passages)")
    quotes = materialize_step(
        passages.where("level > 0").join(broadcast_if_small(unresolved), "row")
    )
    quote_hashes = broadcast_if_small(
        materialize_step(quotes.select("hash").distinct())
    )
    sources = passages.where("level = 0").join(quote_hashes, "hash", "left_semi")
    return union_all(
        [quotes, sources.join(numbered.select("row", "number"), "row")]
    ).drop("row")


def _link_by_quote_overlap(
    passages: DataFrame, min_overlap: float, block_messages: int
) -> DataFrame:
    """Link each reply's ``number`` to a ``parent`` by quote overlap; ties go to the latest one."""
    return (
        _trace_passage_sources(passages, block_messages)
        .groupBy("number", "level", "parent")
        .agg(
            F.expr("sum(if(whole, 0, size)) AS in_sentences"),
            F.expr("sum(if(whole, size, 0)) AS in_wholes"),
        )
        .withColumn(
            "quoted", F.sum("in_sentences").over(Window.partitionBy("number", "level"))
        )
        .where("parent IS NOT NULL")
        .where(F.greatest("in_sentences", "in_wholes") >= min_overlap * F.col("quoted"))
        .groupBy("number")
        .agg(
            F.expr(
                "max(struct(-level, in_sentences + in_wholes, parent)).parent AS parent"
            )
        )
    )


def _trace_passage_sources(passages: DataFrame, block_messages: int) -> DataFrame:
    """Return each quoted passage with its latest earlier source message as ``parent``.

    To limit skew, a window partition holds one block of a passage's occurrences, or one row per
    block, rather than every occurrence.
    """

    def find_previous_source(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("said").over(window.rangeBetween(Window.unboundedPreceding, -1))

    block_expr = f"number div {block_messages} AS block"
    passages = passages.selectExpr(
        "*", block_expr, "if(level = 0, number, null) AS said"
    )
    earlier_block_sources = (
        passages.groupBy("hash", "block")
        .agg(F.max("said").alias("said"))
        .select("hash", "block", find_previous_source("block", "hash").alias("carried"))
        .where("carried IS NOT NULL")
    )
    return (
        passages.withColumn("nearby", find_previous_source("number", "hash", "block"))
        .where("level > 0")
        .join(earlier_block_sources, ["hash", "block"], "left")
        .withColumn("parent", F.coalesce("nearby", "carried"))
    )


def _find_thread_roots(links: DataFrame, block_messages: int) -> DataFrame:
    """Return each reply's thread ``root`` and ``depth``.

    Links are first resolved within each block of messages. Chains that cross blocks use pointer
    jumping: each iteration doubles the distance covered and skips replies already resolved.
    """
    blocks = links.selectExpr("*", f"number div {block_messages} AS block").groupBy(
        "block"
    )
    block_roots = materialize_step(
        blocks.applyInArrow(
            _find_block_roots, "number bigint, root bigint, depth bigint"
        )
    )
    is_root_in_block = F.expr(
        f"root div {block_messages} = number div {block_messages}"
    )
    resolved = [block_roots.where(is_root_in_block)]
    unresolved = block_roots.where(~is_root_in_block)
    while not unresolved.isEmpty():
        ancestors = union_all([*resolved, unresolved]).toDF("root", "further", "more")
        updated_roots = materialize_step(
            unresolved.join(ancestors, "root", "left").selectExpr(
                "number",
                "coalesce(further, root) AS root",
                "depth + coalesce(more, 0) AS depth",
                "further IS NOT NULL AS moved",
            )
        )
        resolved.append(updated_roots.where("NOT moved").drop("moved"))
        unresolved = updated_roots.where("moved").drop("moved")
    return union_all([*resolved, unresolved])


def _find_block_roots(links: pa.Table) -> pa.Table:
    """Return each reply's earliest ancestor reachable through ``links``, and the distance to it."""
    replies = pd.Index(links["number"].to_numpy())
    roots = links["parent"].to_numpy().copy()
    depths = np.ones(len(links), np.int64)
    while (root_has_parent := (root_indices := replies.get_indexer(roots)) >= 0).any():
        depths[root_has_parent] += depths[root_indices[root_has_parent]]
        roots[root_has_parent] = roots[root_indices[root_has_parent]]
    return pa.table({"number": links["number"], "root": roots, "depth": depths})
