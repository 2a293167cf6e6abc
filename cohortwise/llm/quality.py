"""Quality rules with adaptive thresholds per language and source, using only Spark expressions.

Each metric is summarized per language and source as counts in logarithmic buckets (DDSketch;
Masson, Rim and Lee, 2019). Sketches merge by addition, both across tasks and when rolled up from
source to language to corpus, and their quantiles are independent of row order. Thresholds are
Tukey fences rather than percentiles, so a clean source does not lose a fixed fraction of its texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.sql import (
    aggregate,
    array_of,
    derive,
    literal,
    over_clause,
    project,
    struct_of,
)
from cohortwise.llm.columns import (
    TEXT,
    digest,
    let,
    pack_columns,
    index_range,
    unpack_columns,
)
from cohortwise.operators.joins import lookup_join
from cohortwise.operators.validation import require_columns
from cohortwise.workspace import checkpoint

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_SKETCH_VALUE = 1e-9
_GROUP_KEY = "array(string(lang), string(source))"


@dataclass(frozen=True)
class Rule:
    """A rule that flags high outliers of a metric, defined in SQL over the `text_counts` columns.

    ``least_spread`` is a lower bound on the interquartile range (IQR). It prevents a single symbol
    from making a text an outlier when the metric is zero for nearly all texts.
    """

    name: str
    measure: str
    least_spread: float
    also_too_low: bool = False


RULES = (
    Rule("mean_word_length", "try_divide(word_chars, n_words)", 0.6, also_too_low=True),
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", 0.04),
    Rule("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", 0.17),
    Rule("capital_share", "try_divide(n_capitals, word_chars)", 0.1),
    Rule("digit_share", "try_divide(n_digits, word_chars)", 0.1),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the fixed base rules and the adaptive thresholds.

    Each threshold is ``fence_spreads`` IQRs beyond a quartile, computed over the texts that pass
    the base rules. A source with fewer than ``min_documents`` such texts in a language falls back
    to that language's thresholds, and a language with too few falls back to those of the corpus.
    """

    min_words: int = 50
    max_repeat_percent: float = 50
    rules: Sequence[Rule] = RULES
    fence_spreads: float = 3.0
    min_documents: int = 50

    def __post_init__(self):
        if not self.rules or self.fence_spreads < 0:
            raise InvalidParameterError(
                "Give at least one rule, and fences outside the quartiles."
            )


DEFAULT_POLICY = QualityPolicy()


def _count_chars(char_class: str) -> str:
    stripped = f"regexp_replace(body, {literal(f'[{char_class}]+')}, '')"
    return f"bigint(octet_length(body) - octet_length({stripped}))"


def _filter_to_duplicates(values: str, key: str) -> str:
    """Filter ``values`` to those with a duplicate leading ``key``, sorting to make them adjacent."""
    prev_key, next_key = (
        key.format(f"get(sorted, rank {offset})") for offset in ("- 1", "+ 1")
    )
    is_duplicate = f"{key.format('one')} IN ({prev_key}, {next_key})"
    return let(
        "sorted",
        f"sort_array({values})",
        f"filter(sorted, (one, rank) -> {is_duplicate})",
    )


def _count_repeated_words() -> str:
    """Build SQL to count the words covered by repeated word trigrams.

    Each trigram is first packed into one integer, with its hash in the high bits and its position
    in the low bits. Only the few with duplicate hashes are then compared as text.
    """
    trigram_words = "words[at], words[at + 1], words[at + 2]"
    pack_fn = f"at -> shiftleft(xxhash64({trigram_words}), 32) + at"
    packed = f"transform({index_range('(size(words) - 2)')}, {pack_fn})"
    candidates = f"transform({_filter_to_duplicates(packed, 'shiftright({}, 32)')}, n -> int(n & {2**31 - 1}))"
    trigram = struct_of(words=f"concat_ws(' ', {trigram_words})", at="at")
    repeated = _filter_to_duplicates(
        f"transform({candidates}, at -> {trigram})", "{}.words"
    )
    covered = f"flatten(transform({repeated}, one -> sequence(one.at, one.at + 2)))"
    return f"bigint(size(array_distinct({covered})))"


def text_counts(text: str = TEXT) -> str:
    """Build a SQL struct of full-text counts for the rules. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    """
    counts = struct_of(
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=_count_chars("#*$%&|<>"),
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=_count_repeated_words(),
        n_lines="bigint(size(lines))",
        n_capitals=_count_chars("A-Z"),
        n_digits=_count_chars("0-9"),
    )
    words = r"regexp_extract_all(body, '\\S+', 0)"
    lines = r"filter(split(body, '\n'), line -> line RLIKE '\\S')"
    return let(
        "body",
        f"make_valid_utf8({text})",
        let("words", words, let("lines", lines, counts)),
    )


def _rule_metrics(policy: QualityPolicy) -> str:
    return array_of(f"double({rule.measure})" for rule in policy.rules)


def build_quantile_sketches(
    doc_stats: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the number of texts ``n`` per ``text_group``, ``rule`` and ``bucket``."""
    metrics = doc_stats.selectExpr(
        "text_group", f"posexplode({_rule_metrics(policy)}) AS (rule, value)"
    )
    bucket = f"int(ceil(ln(greatest(value, {literal(_MIN_SKETCH_VALUE)})) / {math.log(_BUCKET_GROWTH_FACTOR)}))"
    return aggregate(
        derive(metrics, bucket=bucket), ["text_group", "rule", "bucket"], n="count(*)"
    )


def fences(sketches: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Compute the Tukey ``fences`` (``low``, ``high``) for each ``text_group``, in rule order.

    ``sketches`` should be materialized, and may be the union of `build_quantile_sketches` results
    from several batches.
    """
    scopes = "explode(transform(sequence(0, 2), parts -> slice(text_group, 1, parts)))"
    keys = ["scope", "rule"]
    merged = aggregate(derive(sketches, scope=scopes), [*keys, "bucket"], n="sum(n)")
    cumulative = derive(
        merged,
        value=f"2 * pow({_BUCKET_GROWTH_FACTOR}, bucket) / {_BUCKET_GROWTH_FACTOR + 1}",
        through=f"sum(n) {over_clause(keys, 'bucket')}",
        total=f"sum(n) {over_clause(keys)}",
    )
    quartiles = aggregate(
        cumulative.filter(f"total >= {policy.min_documents} OR size(scope) = 0"),
        keys,
        q1="min(if(4 * through >= total, value, NULL))",
        q3="min(if(4 * through >= 3 * total, value, NULL))",
    )
    min_iqr = array_of(literal(float(rule.least_spread)) for rule in policy.rules)
    two_sided = array_of(str(rule.also_too_low) for rule in policy.rules)
    margin = f"{literal(policy.fence_spreads)} * greatest(q3 - q1, {min_iqr}[rule])"
    bounds = struct_of(
        rule="rule",
        low=f"if({two_sided}[rule], q1 - {margin}, 0)",
        high=f"q3 + {margin}",
    )
    scope_bounds = aggregate(
        quartiles, ["scope"], fences=f"sort_array(collect_list({bounds}))"
    )
    group_scopes = derive(sketches.select("text_group").distinct(), scope=scopes)
    candidates = lookup_join(group_scopes, scope_bounds, ["scope"], "inner")
    return aggregate(candidates, ["text_group"], fences="max_by(fences, size(scope))")


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the IDs, `text_counts` and quality check results for each row of ``docs``.

    ``base_failed`` flags too few words or too many repeated words, ``failed_rules`` lists the
    violated adaptive rules, and ``kept`` is true if all checks pass. Thresholds are inclusive.
    A null text has no words. A null language or source forms its own group. Duplicate rows are
    each counted and each get a result. Other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text", "lang", "source"])
    counts = project(
        docs,
        "doc_id",
        f"inline(array({text_counts()}))",
        text_key=digest(TEXT),
        text_group=_GROUP_KEY,
    )
    doc_stats = derive(
        checkpoint(counts),
        base_failed=f"n_words < {policy.min_words}"
        f" OR 100 * n_repeat_words > {policy.max_repeat_percent} * n_words",
    )
    sketches = checkpoint(
        build_quantile_sketches(doc_stats.filter("NOT base_failed"), policy)
    )
    violations = array_of(
        f"if({rule.measure} NOT BETWEEN fences[{i}].low AND fences[{i}].high, '{rule.name}', NULL)"
        for i, rule in enumerate(policy.rules)
    )
    return derive(
        lookup_join(doc_stats, fences(sketches, policy), ["text_group"]),
        failed_rules=f"array_compact({violations})",
        kept="NOT base_failed AND size(failed_rules) = 0",
    ).drop("fences")


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass `assess_quality`, preserving all columns."""
    join_keys = ["text_key", "text_group"]
    rejected = (
        assess_quality(docs, policy).filter("NOT kept").select(*join_keys).distinct()
    )
    packed = pack_columns(docs, text_key=digest(TEXT), text_group=_GROUP_KEY)
    return unpack_columns(
        lookup_join(packed, rejected, join_keys, "left_anti", sparse=True)
    )
