"""Remove lines whose template recurs across documents, using only Spark expressions.

Lines are parsed with a fixed-depth tree, as in the Drain log parser (He et al., 2017):

1. Clearly variable tokens (containing a digit, ``@`` or ``://``) are masked with wildcards. The
   normalized line is called its *shape*.
2. The token count and the leading tokens determine the line's *leaf*.
3. Within a leaf, a token is constant if enough documents have it at the same position. Masking
   the remaining tokens gives the line's *template*.

Drain merges lines sequentially. Step 3 uses token frequencies instead, so the result is
independent of row order and no leaf has to fit in a single task.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.sql import aggregate, derive, literal, project, struct_of
from cohortwise.llm.columns import (
    PAYLOAD_COL,
    TEXT,
    digest,
    let,
    pack_columns,
    index_range,
    unpack_columns,
)
from cohortwise.llm.simhash import fingerprint_sql
from cohortwise.operators.joins import (
    lookup_join,
    lookup_join_materialized,
    split_by_bloom_filter,
)
from cohortwise.operators.validation import require_columns
from cohortwise.workspace import checkpoint

WILDCARD = "<*>"

_LINES = rf"split({TEXT}, '\n')"
_ORIGINAL_TEXT = f"string({PAYLOAD_COL}.text)"
_VARIABLE_TOKEN = literal(r"(?<!\S)(?=\S*(?:[0-9@]|://))\S+")
_NEEDS_NORMALIZATION = literal(r"[0-9:@\t\x0B\f\r]")


@dataclass(frozen=True)
class TemplatePolicy:
    """Settings for extracting line templates and detecting recurring ones.

    The first ``depth`` tokens determine the leaf. The fraction of constant tokens in a line must be
    at least ``similarity``; otherwise the line is compared unmasked. A template recurs if it is in
    at least ``min_documents`` distinct texts. Increase this for corpora where ordinary sentences
    repeat by chance. ``keep_first`` keeps a recurring template in the text with the smallest
    ``doc_id``.

    A *passage* is one or more consecutive lines that total more than ``passage_tokens`` tokens and
    whose templates all appear in earlier texts. Repeats that long are unlikely to be coincidental,
    so passages are removed from the second text onward. Blank lines do not end a passage. A single
    line of that length is treated as content rather than boilerplate, and is always kept in the
    first text containing it. Set ``passage_tokens`` to None to disable passage detection.

    Set ``near_copy_bits`` only if the next step drops near-duplicates within that SimHash distance.
    A text within that distance of the first text containing one of its passages then keeps its
    passages, so that it is dropped entirely instead of being reduced to its few edited lines.
    """

    depth: int = 2
    similarity: float = 0.5
    min_documents: int = 5
    keep_first: bool = False
    passage_tokens: int | None = 50
    near_copy_bits: int | None = None

    def __post_init__(self):
        if self.depth < 1 or self.min_documents < 2 or not 0 < self.similarity <= 1:
            raise InvalidParameterError(
                "A template needs a leading token, two documents and a similarity in (0, 1]."
            )


DEFAULT_POLICY = TemplatePolicy()


def _count_occurrences(text: str, substring: str) -> str:
    return f"((octet_length({text}) - octet_length(replace({text}, '{substring}'))) DIV {len(substring)})"


def _token_count(shape: str) -> str:
    return f"if({shape} = '', 0, {_count_occurrences(shape, ' ')} + 1)"


def _normalize_line(line: str, policy: TemplatePolicy) -> str:
    """Build SQL to collapse whitespace and, if enough constants remain, mask variable tokens."""
    num_constants = (
        f"{_token_count('masked')} - {_count_occurrences('masked', WILDCARD)}"
    )
    shape = f"if({num_constants} >= {policy.similarity} * {_token_count('masked')}, masked, spaced)"
    masked = let(
        "masked", f"regexp_replace(spaced, {_VARIABLE_TOKEN}, '{WILDCARD}')", shape
    )
    normalized = let("spaced", rf"trim(regexp_replace({line}, '\\s+', ' '))", masked)
    needs_normalization = (
        f"{line} RLIKE {_NEEDS_NORMALIZATION} OR contains({line}, '  ')"
    )
    return f"if({needs_normalization}, {normalized}, trim({line}))"


def _leaf_key(shape: str, policy: TemplatePolicy) -> str:
    return f"xxhash64({_token_count(shape)}, substring_index({shape}, ' ', {policy.depth}))"


def _map_lines(policy: TemplatePolicy, /, **fields: str) -> str:
    """Map each line to a struct of ``fields``, whose SQL may reference ``shape`` and ``number``."""
    parsed = let("shape", _normalize_line("line", policy), struct_of(**fields))
    return f"transform({_LINES}, (line, number) -> {parsed})"


def _parse_lines(docs: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Return one narrow row per non-blank line, with its ``rank`` among the text's non-blank lines.

    The lines are checkpointed as one array per document before being exploded.
    """
    leaf = _leaf_key("shape", policy)
    tokens = _token_count("shape")
    all_lines = _map_lines(
        policy, number="number", leaf=leaf, shape_id="xxhash64(shape)", tokens=tokens
    )
    non_blank = f"filter({all_lines}, line -> line.tokens > 0)"
    checkpointed = checkpoint(
        project(docs, "doc_id", text_key=digest(TEXT), lines=non_blank)
    )
    exploded = checkpointed.selectExpr(
        "doc_id", "text_key", "posexplode(lines) AS (rank, line)"
    )
    return exploded.select("doc_id", "text_key", "rank", "line.*")


def _learn_templates(
    docs: DataFrame, lines: DataFrame, policy: TemplatePolicy
) -> DataFrame:
    """Return the ``learned`` template of each shape where token frequencies reveal more variables.

    Leaves with few lines or a single shape are skipped, since counting would not change them.
    In the remaining leaves, each shape is tokenized only once.
    """
    min_constants = policy.depth + 2
    is_candidate = (
        f"count(*) >= {policy.min_documents} AND min(shape_id) != max(shape_id)"
    )
    leaves = aggregate(
        lines.filter(f"tokens > {min_constants}"), ["leaf"], is_busy=is_candidate
    )
    shapes_expr = _map_lines(policy, shape="shape", leaf=_leaf_key("shape", policy))
    texts = project(docs, "text", text_id=f"xxhash64({TEXT})")
    line_shapes = texts.selectExpr("text_id", f"inline({shapes_expr})")
    candidates, _ = split_by_bloom_filter(
        line_shapes, leaves.filter("is_busy"), ["leaf"]
    )
    shapes = checkpoint(
        aggregate(candidates, ["leaf", "shape"], texts="count(DISTINCT text_id)")
    )

    keyed_shapes = derive(
        shapes, shape_id="xxhash64(shape)", tokens=_token_count("shape")
    )
    exploded = keyed_shapes.selectExpr(
        "*", "posexplode(split(shape, ' ')) AS (place, token)"
    )
    tokens = project(
        exploded.filter(f"token != '{WILDCARD}'"),
        "leaf",
        "shape_id",
        "tokens",
        "texts",
        placed_token="xxhash64(leaf, place, token)",
    )
    token_support = aggregate(tokens, ["placed_token"], support="sum(texts)")
    frequent_tokens = token_support.filter(f"support >= {policy.min_documents}")
    per_shape = aggregate(
        lookup_join(tokens, frequent_tokens, ["placed_token"], "inner"),
        ["leaf", "shape_id", "tokens"],
        common="sort_array(collect_list(struct(support, placed_token)), false)",
    )
    # The most frequent tokens form the template. Much rarer ones are common values of a variable.
    num_required = f"int(greatest(ceil({policy.similarity} * tokens), {min_constants}))"
    constants = f"filter(common, token -> 2 * token.support > common[{num_required} - 1].support)"
    return project(
        per_shape.filter(f"size(common) >= {num_required}"),
        "leaf",
        "shape_id",
        learned=f"xxhash64(sort_array({constants}.placed_token))",
    )


def _filter_passage_lines(lines: str, passage_tokens: int) -> str:
    """Build SQL to filter sorted ``lines`` to consecutive runs of over ``passage_tokens`` tokens."""
    is_start = "at = 0 OR get(copied, at - 1).rank + 1 != copied[at].rank"
    starts = f"filter({index_range('size(copied)')}, at -> {is_start})"
    run = "slice(copied, at + 1, coalesce(get(starts, nth + 1), size(copied)) - at)"
    is_passage = (
        f"aggregate(run, 0L, (total, line) -> total + line.tokens) > {passage_tokens}"
    )
    passages = f"filter(transform(starts, (at, nth) -> {run}), run -> {is_passage})"
    return let("copied", lines, let("starts", starts, f"flatten({passages})"))


def _remove_lines(text: str, line_numbers: str) -> str:
    remaining = f"transform(array_except({index_range('size(lines)')}, {line_numbers}), at -> lines[at])"
    return let("lines", rf"split({text}, '\n')", rf"array_join({remaining}, '\n')")


def _exempt_near_duplicates(
    docs: DataFrame, removals: DataFrame, max_distance: int
) -> DataFrame:
    """Clear ``passages`` for each text within ``max_distance`` SimHash bits of one of its originals.

    An original (``keeper``) is the first text containing a passage line. Texts are compared after
    line removal. An original may itself be exempt, so the text must be within the distance both
    with and without the original's own passages.
    """
    keyed_removals = checkpoint(derive(removals, text_id="xxhash64(text_key)"))
    pairs = project(
        keyed_removals.filter("size(array_except(passages.number, recurring)) > 0"),
        "text_id",
        keeper="explode(array_distinct(passages.keeper))",
    )
    pair_members = pairs.selectExpr(
        "posexplode(array(text_id, keeper)) AS (side, text_id)"
    )
    candidates = project(
        aggregate(pair_members, ["text_id"], keeps="max(side) = 1").join(
            keyed_removals, "text_id", "left"
        ),
        "text_id",
        surely_cut="coalesce(recurring, array())",
        perhaps_cut="if(keeps, array_except(passages.number, recurring), NULL)",
    )
    texts = project(docs, body=TEXT, text_id=f"xxhash64({digest(TEXT)})")
    both_variants = "array(surely_cut, concat(surely_cut, perhaps_cut))"
    removal_variants = f"if(size(perhaps_cut) > 0, {both_variants}, array(surely_cut))"
    fingerprint_expr = let(
        "rest", _remove_lines("body", "gone"), fingerprint_sql("rest")
    )
    fingerprinted = project(
        lookup_join(texts, candidates, ["text_id"], "inner", sparse=True),
        "text_id",
        prints=f"transform({removal_variants}, gone -> {fingerprint_expr})",
    )
    fingerprints = checkpoint(fingerprinted.distinct())
    copies = project(
        pairs.join(fingerprints, "text_id"),
        own="prints[0]",
        copy="text_id",
        keeper="keeper",
    )
    joined = lookup_join_materialized(
        copies, fingerprints.withColumnRenamed("text_id", "keeper"), ["keeper"], "inner"
    )
    near_duplicates = joined.filter(
        f"forall(prints, other -> bit_count(own ^ other) <= {max_distance})"
    )
    exempt_ids = project(near_duplicates, text_id="copy", is_spared="true").distinct()
    flagged = keyed_removals.join(exempt_ids, "text_id", "left")
    return derive(flagged, passages="if(is_spared, array(), passages)")


def _dropped_line_numbers(docs: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Return the sorted line numbers to drop for each affected ``text_key``."""
    lines = _parse_lines(docs, policy)
    templates = checkpoint(_learn_templates(docs, lines, policy))
    templated = derive(
        lookup_join_materialized(lines, templates, ["leaf", "shape_id"], sparse=True),
        template="coalesce(learned, shape_id)",
        text_id="xxhash64(text_key)",
    )
    keys = ["leaf", "template"]
    per_text = aggregate(templated, [*keys, "text_id"], id="min(doc_id)")
    first_text = "min(struct(id IS NULL, id, text_id))"
    template_stats = aggregate(per_text, keys, texts="count(*)", first=first_text)
    passages_enabled = policy.passage_tokens is not None
    repeated_templates = project(
        template_stats.filter(
            f"texts >= {2 if passages_enabled else policy.min_documents}"
        ),
        *keys,
        keeper="first.text_id",
        recurs=f"texts >= {policy.min_documents}",
    )
    line_positions = templated.select(*keys, "text_key", "rank", "number", "tokens")
    passage_tokens = policy.passage_tokens if passages_enabled else sys.maxsize
    matched_lines = derive(
        lookup_join(line_positions, repeated_templates, keys, "inner", sparse=True),
        is_copied="xxhash64(text_key) != keeper",
        goes=f"recurs AND (is_copied OR NOT ({policy.keep_first} OR tokens > {passage_tokens}))",
    )
    candidates = aggregate(
        matched_lines.filter("is_copied OR goes"),
        ["text_key"],
        recurring="collect_set(if(goes, number, NULL))",
        repeats="collect_set(if(is_copied, struct(rank, number, tokens, keeper), NULL))",
    )
    removals = derive(
        candidates,
        passages=_filter_passage_lines("sort_array(repeats)", passage_tokens),
    )
    if policy.near_copy_bits is not None:
        removals = _exempt_near_duplicates(
            docs, removals.drop("repeats"), policy.near_copy_bits
        )
    line_numbers = "sort_array(array_union(recurring, passages.number))"
    return project(removals, "text_key", numbers=line_numbers).filter(
        "size(numbers) > 0"
    )


def _prepare_line_removal(
    docs: DataFrame, policy: TemplatePolicy
) -> tuple[DataFrame, dict[str, str]]:
    """Return the packed documents with their dropped line ``numbers``, and the column updates."""
    require_columns(docs, ["doc_id", "text"])
    packed = pack_columns(docs, text_key=digest(TEXT))
    joined = lookup_join(
        packed, _dropped_line_numbers(docs, policy), ["text_key"], sparse=True
    )
    cleaned_text = _remove_lines(_ORIGINAL_TEXT, "numbers")
    updates = {"text": "cut_text"}
    if "n_chars" in docs.columns:
        updates["n_chars"] = (
            f"if(numbers IS NULL, {PAYLOAD_COL}.n_chars, length(cut_text))"
        )
    return (
        derive(
            joined, cut_text=f"if(numbers IS NULL, {_ORIGINAL_TEXT}, {cleaned_text})"
        ),
        updates,
    )


def drop_recurring_lines(
    docs: DataFrame, policy: TemplatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return every row of ``docs`` with lines matching recurring templates removed from ``text``.

    Adds or overwrites ``n_lines`` (the count before removal), ``n_dropped`` and ``dropped_lines``
    (zero-based line numbers). If there is an ``n_chars`` column, it is updated for changed texts.

    Lines are split on line feeds. Blank lines and lines that repeat only within one text are kept.
    Identical texts count as one document and lose the same lines, so exact duplicates never cause
    a text to be emptied. A null text stays null and has no lines; a text with every line removed
    becomes an empty string.
    """
    cleaned, updates = _prepare_line_removal(docs, policy)
    newline_count = _count_occurrences(_ORIGINAL_TEXT, "\n")
    return unpack_columns(
        cleaned,
        **updates,
        n_lines=f"coalesce({newline_count} + 1, 0)",
        n_dropped="bigint(size(coalesce(numbers, array())))",
        dropped_lines="coalesce(numbers, array())",
    )


def clean_recurring_lines(
    docs: DataFrame, policy: TemplatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Like `drop_recurring_lines`, but add no columns and drop rows left blank by the removal."""
    cleaned, updates = _prepare_line_removal(docs, policy)
    return unpack_columns(
        cleaned.filter(r"numbers IS NULL OR cut_text RLIKE '\\S'"), **updates
    )
