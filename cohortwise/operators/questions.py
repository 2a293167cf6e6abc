"""Evaluate a log of probability questions against a survey; both can be arbitrarily large.

A list of equality conditions is encoded as a bit mask and the expected bits of a feature vector's
packed key. The survey is aggregated by masked key and equi-joined to the questions.

To avoid one aggregation per mask, the most frequent masks are grouped under a *cover*, the union of
their features, as long as its cardinality stays low. Vectors are aggregated by cover and then
rolled up to each mask. Every other question is joined on its *anchor*, its conditions on the few
highest-cardinality features, and its remaining bits are applied as a post-join filter. This bounds
how many times the survey is replicated, regardless of the number of distinct masks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame

from cohortwise.errors import UnsupportedAnalysisError
from cohortwise.functions.packing import PACKED_COL, BitPacker
from cohortwise.functions.sql import (
    aggregate,
    all_of,
    array_of,
    derive,
    literal,
    literal_array,
    is_in,
    project,
)
from cohortwise.operators.joins import (
    can_broadcast,
    lookup_join,
    lookup_join_materialized,
)
from cohortwise.operators.probability import probabilities
from cohortwise.operators.requests import (
    has_invalid_answer,
    has_unknown_feature,
    with_deduplicated_entries,
)
from cohortwise.operators.variants import CLEAN_VARIANTS, FULL, UNIQUE
from cohortwise.questionnaire import Questionnaire
from cohortwise.workspace import checkpoint, concurrently

# Maximum cells per cover, so that map-side aggregation stays effective.
COVER_CELLS = 2**16
# Assumed cardinality of a feature without a fixed set of answers.
OPEN_FEATURE_CELLS = 128
# Limits on the masks considered for covers and on the features that anchors can use.
PLANNED_MASKS = 64
ANCHOR_FEATURES = 5

_COUNT_EXPRS = {
    "full_negatives": "negatives",
    "full_positives": "positives",
    "unique_negatives": "least(negatives, 1L)",
    "unique_positives": "least(positives, 1L)",
}
_SUM_EXPRS = {name: f"sum({name})" for name in _COUNT_EXPRS}


class _FeatureMasks:
    """Feature sets as bit masks: a bit field per packed feature and a flag per unpacked one."""

    def __init__(self, survey: Questionnaire):
        self.survey = survey
        self.packing = BitPacker(survey.features)
        fields = self.packing.fields
        unpacked = self.packing.loose
        used_bits = sum(field.width for field in fields.values())
        if used_bits + len(unpacked) > 63:
            raise UnsupportedAnalysisError(
                "The questionnaire has too many features for one mask."
            )
        self.bits = {name: field.mask for name, field in fields.items()}
        self.bits |= {name: 1 << bit for bit, name in enumerate(unpacked, used_bits)}
        self.key = ["mask", *self.packing.key]
        self.levels = [
            (
                self.bits[v.name],
                v.span[1] - v.span[0] + 1 if v.span else OPEN_FEATURE_CELLS,
            )
            for v in survey.features
        ]
        highest_cardinality = sorted(self.levels, key=lambda level: -level[1])[
            :ANCHOR_FEATURES
        ]
        self.anchor_bits = sum(bits for bits, _ in highest_cardinality)

    def covers(self, masks: Iterable[int]) -> dict[int, list[int]]:
        """Group masks by cover, skipping those whose cardinality exceeds `COVER_CELLS`.

        In descending order of cardinality, each mask is greedily assigned to the cover it enlarges
        by the smallest factor.
        """

        @cache
        def count_cells(mask: int) -> int:
            return math.prod(count for bits, count in self.levels if mask & bits)

        covers: dict[int, list[int]] = {}
        eligible_masks = (mask for mask in masks if count_cells(mask) <= COVER_CELLS)
        for mask in sorted(eligible_masks, key=lambda mask: (-count_cells(mask), mask)):
            candidates = (
                cover for cover in covers if count_cells(cover | mask) <= COVER_CELLS
            )
            best_cover = min(
                candidates,
                key=lambda cover: count_cells(cover | mask) / count_cells(cover),
                default=mask,
            )
            members = [*covers.pop(best_cover, []), mask]
            covers.setdefault(best_cover | mask, []).extend(members)
        return covers

    def blanked(self, mask: str, prefix: str = "") -> dict[str, str]:
        """Build key expressions that zero out the features outside ``mask``.

        Pass a ``prefix`` such as ``"cell."`` to read the key from a struct.
        """
        return {
            "mask": mask,
            PACKED_COL: f"{prefix}{PACKED_COL} & {mask}",
            **{
                n: f"if({mask} & {self.bits[n]}L = 0, 0D, {prefix}{n})"
                for n in self.packing.loose
            },
        }

    def apply(self, counts_df: DataFrame, masks: str) -> DataFrame:
        """Explode each row over the array ``masks``, zeroing out features outside each mask."""
        exploded_df = derive(
            counts_df, applied=f"explode(CAST({masks} AS ARRAY<BIGINT>))"
        )
        return project(exploded_df, *_COUNT_EXPRS, **self.blanked("applied"))


def _questions_to_patterns(questions_df: DataFrame, masks: _FeatureMasks) -> DataFrame:
    """Encode each question as a ``mask`` and key. The mask is null if no valid row can match."""
    survey, packer = masks.survey, masks.packing
    names = survey.feature_names
    answers = {name: f"counted[{index}].answer" for index, name in enumerate(names)}
    index = f"int(array_position({literal_array(names)}, entry.feature)) - 1"
    is_consistent = (
        f"forall(entries, entry -> entry.answer <=> get(counted, {index}).answer)"
    )
    mask = " | ".join(
        f"nvl2({answers[name]}, {bits}L, 0L)" for name, bits in masks.bits.items()
    )
    encoded = (
        f"coalesce({f.encode(answers[name])}, 0L)" for name, f in packer.fields.items()
    )
    is_known_variant = is_in(
        f"coalesce(dataset_variant, {literal(FULL)})", CLEAN_VARIANTS
    )
    return project(
        with_deduplicated_entries(questions_df, "conditions", survey),
        "question_id",
        unique=f"dataset_variant <=> {literal(UNIQUE)}",
        outcome="coalesce(target_value, 1)",
        rejected=f"NOT {is_known_variant} OR {has_unknown_feature(survey)}",
        possible=f"NOT rejected AND NOT {has_invalid_answer(survey)} AND {is_consistent}",
        mask=f"if(possible, {mask}, NULL)",
        **{PACKED_COL: f"if(possible, {' | '.join(encoded) or '0L'}, 0L)"},
        **{name: f"coalesce({answers[name]}, 0D)" for name in packer.loose},
    )


def _count_by_covering_masks(
    vectors_df: DataFrame,
    patterns_df: DataFrame,
    masks: _FeatureMasks,
    covers: dict[int, list[int]],
) -> DataFrame:
    cells_df = aggregate(
        masks.apply(vectors_df, literal_array(covers)), masks.key, **_SUM_EXPRS
    )
    cover_index = (
        f"int(array_position(CAST({literal_array(covers)} AS ARRAY<BIGINT>), mask)) - 1"
    )
    masked_df = masks.apply(
        cells_df, f"get({array_of(map(literal_array, covers.values()))}, {cover_index})"
    )
    if can_broadcast(patterns_df):
        matched_df = masked_df.join(
            patterns_df.hint("broadcast"), masks.key, "left_semi"
        )
        return aggregate(matched_df, masks.key, **_SUM_EXPRS)
    return aggregate(masked_df, masks.key, **_SUM_EXPRS).join(
        patterns_df, masks.key, "left_semi"
    )


def _count_by_anchor(
    vectors_df: DataFrame, patterns_df: DataFrame, masks: _FeatureMasks
) -> DataFrame:
    """Count matches by aggregating once per anchor, grouped by all features its patterns use."""
    anchor = f"(mask & {masks.anchor_bits}L)"
    anchor_rows = aggregate(
        derive(patterns_df, anchor=anchor), ["anchor"], named="bit_or(mask)"
    ).collect()
    masked_df = masks.apply(vectors_df, literal_array(row.named for row in anchor_rows))
    anchor_key = f"xxhash64({', '.join(masks.blanked(anchor).values())})"
    cell = f"struct({', '.join(masks.key)})"
    cells_df = project(
        aggregate(masked_df, masks.key, **_SUM_EXPRS),
        *_COUNT_EXPRS,
        anchor=anchor_key,
        cell=cell,
    )
    joined_df = lookup_join_materialized(
        cells_df, derive(patterns_df, anchor=anchor_key), ["anchor"], "inner"
    )
    equalities = [
        f"({sql}) = {name}" for name, sql in masks.blanked("mask", "cell.").items()
    ]
    matched_df = joined_df.filter(
        all_of([f"cell.mask & {masks.anchor_bits}L = {anchor}", *equalities])
    )
    return aggregate(matched_df, masks.key, **_SUM_EXPRS)


def _count_matches(
    vectors_df: DataFrame, patterns_df: DataFrame, masks: _FeatureMasks
) -> DataFrame:
    """Return both variants' class counts for each materialized pattern that matches a vector."""
    mask_counts_df = (
        patterns_df.groupBy("mask").count().orderBy(["count", "mask"], ascending=False)
    )
    covers = masks.covers(row.mask for row in mask_counts_df.take(PLANNED_MASKS))
    is_covered = is_in(
        "mask", (mask for members in covers.values() for mask in members)
    )
    covered_df = _count_by_covering_masks(
        vectors_df, patterns_df.filter(is_covered), masks, covers
    )
    return covered_df.union(
        _count_by_anchor(vectors_df, patterns_df.filter(f"NOT {is_covered}"), masks)
    )


def answer_questions(
    questions_df: DataFrame, vectors_df: DataFrame, survey: Questionnaire
) -> DataFrame:
    """Return one row per ``question_id`` with the columns of `probabilities`.

    A question is ``rejected`` if it references an unknown variant or a feature not in the survey.
    """
    masks = _FeatureMasks(survey)
    encoded_df, vectors_df = concurrently(
        questions_df.sparkSession,
        {
            "asked": lambda: checkpoint(
                _questions_to_patterns(questions_df, masks).distinct()
            ),
            "vectors": lambda: checkpoint(
                project(vectors_df, *masks.packing.key, **_COUNT_EXPRS)
            ),
        },
    ).values()
    patterns_df = checkpoint(
        encoded_df.filter("possible").select(*masks.key).distinct()
    )
    totals = aggregate(vectors_df, **_SUM_EXPRS).first()

    def build_counts(
        total_col: str, outcome_col: str, exprs: dict[str, str]
    ) -> dict[str, str]:
        negatives, positives = (
            f"if(unique, {exprs[f'unique_{label}']}, {exprs[f'full_{label}']})"
            for label in ("negatives", "positives")
        )
        outcome_count = (
            f"CASE outcome WHEN 0 THEN {negatives} WHEN 1 THEN {positives} ELSE 0L END"
        )
        return {
            total_col: f"if(rejected, NULL, {negatives} + {positives})",
            outcome_col: f"if(rejected, NULL, {outcome_count})",
        }

    counts_df = project(
        lookup_join(
            encoded_df, _count_matches(vectors_df, patterns_df, masks), masks.key
        ),
        "question_id",
        **build_counts(
            "sample_size",
            "target_rows",
            {name: f"{totals[name] or 0}L" for name in _COUNT_EXPRS},
        ),
        **build_counts(
            "denominator",
            "numerator",
            {name: f"coalesce({name}, 0L)" for name in _COUNT_EXPRS},
        ),
    )
    return derive(probabilities(counts_df), status="coalesce(status, 'rejected')")
