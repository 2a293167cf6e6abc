r"""Convert conversations to and from training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into one block, with each text still delimited::

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Roles and texts are escaped to prevent tag injection: a backslash is inserted after every ``<`` that
is followed by zero or more backslashes and a tag name. Unescaping removes one backslash. All other
text is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.sql import (
    aggregate,
    derive,
    literal,
    over_clause,
    project,
    union_by_name,
    struct_of,
)
from cohortwise.llm.columns import let
from cohortwise.operators.joins import lookup_join, lookup_join_materialized
from cohortwise.operators.validation import require_columns
from cohortwise.workspace import checkpoint

OPEN_TURN = "<turn>"
OPEN_TEXT = "<text>"
CLOSE_TURN = "</turn>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_CHUNK = 512

_TAG_NAME_LOOKAHEAD = r"(?=\\*+(?:/?turn|text))"
_BLOCKS_TYPE = "ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def escape_tags(text: str) -> str:
    pattern = literal("<" + _TAG_NAME_LOOKAHEAD)
    replacement = literal(r"<\\")
    return f"regexp_replace({text}, {pattern}, {replacement})"


def unescape_tags(text: str) -> str:
    pattern = literal(r"<\\" + _TAG_NAME_LOOKAHEAD)
    return f"regexp_replace({text}, {pattern}, '<')"


def _merge_consecutive_turns(turns: str) -> str:
    """Build SQL that merges sorted turns into blocks of consecutive texts with the same role."""
    last_block = "try_element_at(blocks, -1)"
    extended_block = struct_of(
        role="next.role", texts=f"array_append({last_block}.texts, next.text)"
    )
    new_block = struct_of(role="next.role", texts="array(next.text)")
    merge = (
        f"if({last_block}.role = next.role, array_append(slice(blocks, 1, size(blocks) - 1), {extended_block}),"
        f" array_append(blocks, {new_block}))"
    )
    return f"aggregate({turns}, CAST(array() AS {_BLOCKS_TYPE}), (blocks, next) -> {merge})"


def _render_fragments(blocks: str, trained_role: str) -> str:
    """Build SQL that renders blocks as training text fragments, each with a ``trained`` flag.

    The opening tag is omitted if a block continues from the previous chunk (``role_before``), and
    the closing tag is omitted if it continues into the next chunk (``role_after``).
    """

    def make_fragment(text: str, trained: str = "false") -> str:
        return struct_of(text=text, trained=trained)

    is_open = "nth = 0 AND block.role = role_before"
    stays_open = f"nth = size({blocks}) - 1 AND block.role = role_after"
    opening = make_fragment(
        f"if({is_open}, '', concat({literal(OPEN_TURN)}, {escape_tags('block.role')}))"
    )
    closing = make_fragment(f"if({stays_open}, '', {literal(CLOSE_TURN)})")
    content = make_fragment(
        escape_tags("said"), f"block.role = {literal(trained_role)}"
    )
    texts = f"transform(block.texts, said -> array({make_fragment(literal(OPEN_TEXT))}, {content}))"
    block_fragments = f"concat(array({opening}), flatten({texts}), array({closing}))"
    return f"flatten(transform({blocks}, (block, nth) -> {block_fragments}))"


def _loss_spans(fragments: str) -> str:
    end = "so_far.chars + length(next.text)"
    span = struct_of(start="so_far.chars", end=end)
    spans = f"if(next.trained, array_append(so_far.spans, {span}), so_far.spans)"
    initial = struct_of(chars="0", spans=f"CAST(array() AS {_SPANS_TYPE})")
    merge = f"(so_far, next) -> {struct_of(chars=end, spans=spans)}"
    return f"aggregate({fragments}, {initial}, {merge}, so_far -> so_far.spans)"


def _assign_chunks(rows: DataFrame, turns_per_piece: int) -> DataFrame:
    """Add each turn's chunk index, ``piece``, using a sort that splits a conversation across tasks.

    The first and last turns of a chunk also emit a boundary row for the adjacent chunk. That row
    has a null ``said`` and holds the turn's role in ``role_before`` or ``role_after``.

    Row ids are checkpointed before use because a task retry could generate different ones.
    """
    with_ids = checkpoint(derive(rows, copy_id="monotonically_increasing_id()"))
    # Range partitioning samples the sort keys, so include the text only when it breaks a tie.
    hashed = derive(with_ids, slot="xxhash64(conversation, said.turn, said.role)")
    ties = aggregate(hashed, ["slot"], is_tied="count(*) > 1").filter("is_tied")
    text_key = "if(is_tied, said.text, '')"
    sort_key = (
        f"struct(conversation, said.is_unnumbered, said.turn, said.role, {text_key})"
    )
    keyed = derive(lookup_join(hashed, ties, ["slot"], sparse=True), sort_key=sort_key)
    ordered = keyed.orderBy("sort_key", "copy_id").select(*rows.columns)
    indexed = checkpoint(
        derive(
            ordered, run="spark_partition_id()", place="monotonically_increasing_id()"
        )
    )
    keys = ["conversation", "run"]
    partition_stats = aggregate(
        indexed, keys, size="count(*)", first_place="min(place)"
    )
    preceding_turns = f"sum(size) {over_clause(['conversation'], 'run')} - size"
    offsets = project(partition_stats, *keys, shift=f"{preceding_turns} - first_place")
    ranked = derive(
        lookup_join(indexed, offsets, keys),
        piece=f"(place + shift) DIV {turns_per_piece}",
        nth=f"(place + shift) % {turns_per_piece}",
    )
    first_turns, last_turns = (
        ranked.filter(f"nth = {index}") for index in (0, turns_per_piece - 1)
    )
    return union_by_name(
        [
            ranked.select(*rows.columns, "piece"),
            project(
                first_turns, "conversation", piece="piece - 1", role_after="said.role"
            ),
            project(
                last_turns, "conversation", piece="piece + 1", role_before="said.role"
            ),
        ]
    )


def format_conversations(
    turns: DataFrame,
    trained_role: str = TRAINED_ROLE,
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, ordered by ``turn``.

    Returns ``conv_id``, ``piece``, the ``formatted`` text and its ``loss_spans``: the ``start``
    and exclusive ``end``, in code points, of each text from ``trained_role``. A conversation
    normally yields one row with a null ``piece``. One with more than ``turns_per_piece`` rows may
    not fit in a task, so it is split into chunks of that many turns, indexed from 0 in ``piece``.
    Concatenating the chunks in order reproduces the full text. If a chunk starts inside a block,
    ``continued_role`` holds that block's role; otherwise it is null. Span offsets are relative to
    the start of their chunk.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Empty input yields no rows, and other columns are ignored.
    """
    if turns_per_piece < 1:
        raise InvalidParameterError("A piece needs at least one turn.")
    require_columns(turns, ["conv_id", "turn", "role", "text"])
    rows = project(
        turns,
        conversation="array(conv_id)",
        said=struct_of(
            is_unnumbered="turn IS NULL",
            turn="turn",
            role="coalesce(string(role), '')",
            text="coalesce(string(text), '')",
        ),
    )
    size_flags = aggregate(
        rows, ["conversation"], is_long=f"count(*) > {turns_per_piece}"
    )
    long_conv_keys = checkpoint(size_flags.filter("is_long").select("conversation"))
    short_conv_rows = lookup_join_materialized(
        rows, long_conv_keys, ["conversation"], "left_anti", sparse=True
    )
    chunked_rows = derive(
        short_conv_rows,
        piece="bigint(NULL)",
        role_before="string(NULL)",
        role_after="string(NULL)",
    )
    if not long_conv_keys.isEmpty():
        long_conv_rows = lookup_join_materialized(
            rows, long_conv_keys, ["conversation"], "left_semi", sparse=True
        )
        chunked_rows = chunked_rows.unionByName(
            _assign_chunks(long_conv_rows, turns_per_piece)
        )
    chunks = aggregate(
        chunked_rows,
        ["conversation", "piece"],
        turns="sort_array(collect_list(said))",
        role_before="max(role_before)",
        role_after="max(role_after)",
    )
    fragments = let(
        "merged",
        _merge_consecutive_turns("turns"),
        _render_fragments("merged", trained_role),
    )
    return project(
        derive(chunks.filter("size(turns) > 0"), fragments=fragments),
        "conversation[0] AS conv_id",
        "piece",
        formatted="array_join(fragments.text, '')",
        loss_spans=_loss_spans("fragments"),
        continued_role="if(turns[0].role = role_before, role_before, NULL)",
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Parse conversations from ``formatted``, ``loss_spans`` and the optional ``continued_role``.

    Adds ``turns``, the ``role`` and ``text`` of each original turn before merging, and
    ``loss_text``, the text of all loss spans concatenated without a separator.
    """
    role = "continued_role" if "continued_role" in formatted.columns else "string(NULL)"
    prefixed_text = (
        f"concat_ws('', concat({literal(OPEN_TURN)}, {escape_tags(role)}), formatted)"
    )
    blocks = (
        f"filter(split({prefixed_text}, {literal(CLOSE_TURN)}), block -> block != '')"
    )
    fields = f"split(substr(block, {len(OPEN_TURN) + 1}), {literal(OPEN_TEXT)})"
    turn = struct_of(role=unescape_tags("fields[0]"), text=unescape_tags("said"))
    turns = f"fields -> transform(slice(fields, 2, size(fields)), said -> {turn})"
    span_text = unescape_tags(
        "substr(formatted, span.start + 1, span.end - span.start)"
    )
    return derive(
        formatted,
        turns=f"flatten(transform(transform({blocks}, block -> {fields}), {turns}))",
        loss_text=f"array_join(transform(loss_spans, span -> {span_text}), '')",
    )
