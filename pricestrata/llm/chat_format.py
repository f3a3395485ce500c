"""Format conversations as training text with a loss mask, and parse them back into turns.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Text is escaped
by inserting a backslash after every ``<`` that is followed by a pipe or a backslash, so it cannot
contain a special token. Removing the backslash after each ``<`` restores the original text. Roles
are percent-encoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_BLOCK_CHARS = 256


def format_conversations(
    turns: DataFrame,
    keys: Sequence[str] = ("tree_id", "branch"),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return one row per conversation with its ``keys``, ``formatted`` text and ``loss_spans``.

    ``turns`` must have the key columns, ``position``, ``role`` and ``text``. Each span gives the
    zero-based ``start`` and the ``length``, in code points, of the text of one turn whose role is
    in ``trained_roles``, excluding the turn delimiters. Each conversation is aggregated into a
    single value, so it must fit in executor memory.

    Null roles and texts are treated as empty strings, and null keys are grouped like any other
    value. Null positions sort last; turns with the same position are all kept and ordered by
    content. Other columns are ignored. Empty input produces empty output.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    formatted_turns = turns.select(
        struct(*keys).alias("key"),
        "position",
        concat(lit(TURN_START), url_encode(role), lit("\n")).alias("head"),
        escape(text).alias("body"),
        role.isin(list(trained_roles)).alias("trained"),
    ).withColumn("turn", concat("head", "body", lit(f"{TURN_END}\n")))
    running_window = (
        Window.partitionBy("key")
        .orderBy(asc_nulls_last("position"), "head", "body")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = formatted_turns.select(
        "key",
        "turn",
        "trained",
        (
            F.sum(length("turn")).over(running_window) - length("turn") + length("head")
        ).alias("start"),
        length("body").cast("long").alias("length"),
    )
    sorted_turns = sort_array(collect_list(struct("start", "turn")))
    spans = collect_list(when(col("trained"), struct("start", "length")))
    conversations = with_offsets.groupBy("key").agg(
        array_join(sorted_turns["turn"], "").alias("formatted"),
        sort_array(spans).alias("loss_spans"),
    )
    return conversations.select("key.*", "formatted", "loss_spans")


def escape(text: Column) -> Column:
    """Escape any sequence in ``text`` that could be parsed as a special token."""
    backslashes_escaped = replace(text, lit("<\\"), lit("<\\\\"))
    return replace(backslashes_escaped, lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return replace(text, lit("<\\"), lit("<"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and unescaped ``text`` structs."""
    raw_turns = F.filter(
        split(formatted, rf"\Q{TURN_END}\E\n"), lambda turn: turn != ""
    )

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        return struct(
            url_decode(substr(header, lit(len(TURN_START) + 1))).alias("role"),
            unescape(substr(turn, length(header) + 2)).alias("text"),
        )

    return transform(raw_turns, parse_turn)


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask.

    Indexing a UTF-8 string by code point requires a scan from the start, so the conversation is
    split into blocks once and each span scans only the blocks it overlaps.
    """
    spans = loss_spans.cast("array<struct<start: int, size: int>>")

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block = (span.start / _BLOCK_CHARS).cast("int")
        last_block = ((span.start + span.size) / _BLOCK_CHARS).cast("int")
        block_text = concat_ws(
            "", transform(sequence(first_block, last_block), lambda i: get(blocks, i))
        )
        return unescape(substr(block_text, span.start % _BLOCK_CHARS + 1, span.size))

    # Bind the blocks to a lambda argument so they are evaluated once rather than per span.
    wrapped_blocks = array(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    )
    return transform(
        wrapped_blocks,
        lambda blocks: transform(spans, lambda span: extract_span(blocks, span)),
    )[0]
