"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles, sorted by ascending corpus
frequency. A span containing ``needed`` of a window's ``m`` shingles must contain one of the first
``m - needed + 1``, so only that prefix is joined with the corpus. Candidates then pass length and
position filters, which check that the window fits the passage, and are verified word by word.

The corpus is scanned once. `cohortwise.llm.sieve` prefilters it to candidate passages, which are
deduplicated so that a passage shared by many documents is joined only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortwise.functions.sql import (
    aggregate,
    derive,
    literal_array,
    over_clause,
    project,
)
from cohortwise.llm.columns import (
    TEXT,
    digest,
    pack_columns,
    index_range,
    unpack_columns,
)
from cohortwise.llm.sieve import (
    WindowRule,
    validate_window_rule,
    find_candidate_passages,
    tokenize_words,
)
from cohortwise.operators.joins import lookup_join
from cohortwise.operators.validation import require_columns
from cohortwise.workspace import checkpoint

MIN_HIT_PERCENT = 5
EXACT_MATCH_RULE = WindowRule()

_WORDS_KEY = digest("array_join(words, ' ')")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: WindowRule = EXACT_MATCH_RULE,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure how much of each row of ``docs`` overlaps with windows of ``benchmark`` items.

    Returns ``doc_id``, ``text_key``, ``n_words``, ``hit_words`` (the 0-based positions of words
    covered by a match), their count ``n_hit``, the matching ``item_ids`` (as sorted strings), and
    ``contaminated``: true if ``n_hit`` is positive and at least ``min_hit_percent`` of all words.

    Null text has no words, and an item without words has no windows. An item with a null id still
    matches but is not listed; duplicate ids are listed once. Duplicate documents each produce a
    row. An empty benchmark matches nothing. Other columns are ignored.
    """
    validate_window_rule(rule)
    require_columns(docs, ["doc_id", "text"])
    require_columns(benchmark, ["item_id", "text"])
    item_id = col("item_id").cast("string")
    items = checkpoint(benchmark.select(item_id, tokenize_words("text").alias("words")))
    items = items.filter("size(words) > 0")
    text_key = expr(digest(TEXT)).alias("text_key")
    scanned = checkpoint(
        docs.select(
            "doc_id",
            text_key,
            find_candidate_passages("text", items, rule).alias("scan"),
        )
    )
    passages = derive(
        scanned.selectExpr("text_key", "inline(scan.passages)"), passage=_WORDS_KEY
    )

    occurrences = passages.select("text_key", "start", "passage").distinct()
    hits_by_text = aggregate(
        lookup_join(
            occurrences, _match_passages(passages, items, rule), ["passage"], "inner"
        ),
        ["text_key"],
        hits="sort_array(flatten(collect_list(transform(hits, word -> start + word))))",
        ids="sort_array(array_distinct(flatten(collect_set(ids))))",
    )
    return project(
        lookup_join(
            project(scanned, "doc_id", "text_key", "scan.n_words"),
            hits_by_text,
            ["text_key"],
        ),
        "doc_id",
        "text_key",
        "n_words",
        hit_words="coalesce(hits, array())",
        n_hit="bigint(size(hit_words))",
        item_ids="coalesce(ids, array())",
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: WindowRule = EXACT_MATCH_RULE,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by `find_contamination`, preserving all columns."""
    flagged = find_contamination(docs, benchmark, rule, min_hit_percent).filter(
        "contaminated"
    )
    keyed_docs = pack_columns(docs, text_key=digest(TEXT))
    flagged_keys = flagged.select("text_key").distinct()
    return unpack_columns(
        lookup_join(keyed_docs, flagged_keys, ["text_key"], "left_anti", sparse=True)
    )


def _explode_shingles(rows: DataFrame, position_col: str) -> DataFrame:
    """Explode ``words`` into one row per shingle of ``width`` words, with its position and hash."""
    exploded = derive(
        rows, **{position_col: f"explode({index_range('(size(words) - width + 1)')})"}
    )
    return derive(
        exploded, shingle=f"xxhash64(slice(words, {position_col} + 1, width))"
    )


def _select_prefix_shingles(
    windows: DataFrame, frequencies: DataFrame, rule: WindowRule
) -> DataFrame:
    """Select just enough of each distinct window's rarest shingles that a match must share one."""
    min_overlaps = literal_array(map(rule.needed, range(rule.window_words + 1)))
    distinct_windows = derive(
        windows.select("window", "words").distinct(),
        width=f"least(size(words), {rule.shingle_words})",
        needed=f"{min_overlaps}[size(words)]",
    )
    with_frequency = lookup_join(
        _explode_shingles(distinct_windows, "offset"), frequencies, ["shingle"]
    )
    rarity_rank = f"row_number() {over_clause(['window'], 'frequency NULLS FIRST, shingle, offset')}"
    in_prefix = (
        "rarity <= size(words) - width + 1 - needed + 1 AND frequency IS NOT NULL"
    )
    prefixes = derive(with_frequency, rarity=rarity_rank).filter(in_prefix)
    return project(prefixes, "shingle", "window", "offset", "needed", wanted="words")


def _match_passages(
    passages: DataFrame, items: DataFrame, rule: WindowRule
) -> DataFrame:
    """Return the word positions (``hits``) and item ``ids`` for each distinct matching passage."""
    window_size = rule.window_words
    max_offset = rule.window_words - 1
    window_starts = derive(
        items, start=f"explode(sequence(1, greatest(size(words) - {max_offset}, 1)))"
    )
    sliding_windows = project(
        window_starts, "item_id", words=f"slice(words, start, {window_size})"
    )
    windows = derive(sliding_windows, window=_WORDS_KEY)
    widths = aggregate(
        items, widths=f"collect_set(least(size(words), {rule.width(window_size)}))"
    )

    distinct_passages = checkpoint(
        aggregate(passages, ["passage", "words"], copies="count(*)")
    )
    exploded_widths = f"explode(CAST({literal_array(widths.first()[0])} AS ARRAY<INT>))"
    shingles = _explode_shingles(
        derive(distinct_passages, width=exploded_widths), "position"
    )
    frequencies = aggregate(shingles, ["shingle"], frequency="sum(copies)")
    probes = project(
        shingles,
        "passage",
        "shingle",
        "position",
        "width",
        length="size(words)",
        skipped=f"greatest(position - {max_offset}, 0)",
        nearby=f"slice(words, skipped + 1, position - skipped + {window_size})",
    )

    candidates = lookup_join(
        probes,
        _select_prefix_shingles(windows, frequencies, rule),
        ["shingle"],
        "inner",
    )
    in_bounds = derive(candidates, first="position - offset").filter(
        "size(wanted) <= length AND first >= 0 AND first + size(wanted) <= length"
    )
    is_shingle_match = (
        "slice(wanted, at + 1, width) = slice(nearby, first - skipped + at + 1, width)"
    )
    overlap = f"size(filter({index_range('(size(wanted) - width + 1)')}, at -> {is_shingle_match}))"
    verified = in_bounds.filter(f"if(first >= 0, {overlap} >= needed, false)")
    matches = checkpoint(
        project(verified, "passage", "window", "first", size="size(wanted)")
    )

    matched_words = project(
        matches, "passage", word="explode(sequence(first, first + size - 1))"
    )
    window_items = windows.select("window", "item_id").distinct()
    matched_items = lookup_join(
        matches.select("passage", "window").distinct(),
        window_items,
        ["window"],
        "inner",
    )
    return aggregate(
        matched_words.unionByName(matched_items, allowMissingColumns=True),
        ["passage"],
        hits="collect_set(word)",
        ids="collect_set(item_id)",
    )
