"""Population estimates from a stratified, clustered and weighted survey sample.

Standard errors use Taylor linearisation: per-response scores are summed by sampling unit, and
the sampling variance is estimated from the within-stratum variance of those totals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.errors import ModelTrainingError
from cohortwise.functions.distributions import t_critical_value, t_p_value
from cohortwise.functions.estimates import DEFAULT_LEVEL, logistic_probability
from cohortwise.functions.matrices import cross_products
from cohortwise.functions.rules import all_valid, is_finite
from cohortwise.functions.sql import (
    aggregate,
    derive,
    literal,
    project,
    create_small_df,
)
from cohortwise.operators.cells import aggregate_by_variable
from cohortwise.operators.evaluation import zero_if_negligible
from cohortwise.operators.hypothesis import OVERALL_VARIABLE, with_overall_variable
from cohortwise.operators.joins import lookup_join, salts_per_key
from cohortwise.operators.logit import LogitSpec, fit_logits
from cohortwise.operators.regression import INTERCEPT
from cohortwise.operators.variants import (
    pack_responses,
    valid_responses,
    unpack_features,
)
from cohortwise.questionnaire import Questionnaire
from cohortwise.workspace import (
    checkpoint,
    concurrently,
    locked_cached_property,
    shuffle_partitions,
)

VALID_DESIGN_FILTER = (
    "stratum_id IS NOT NULL AND unit_id IS NOT NULL "
    f"AND sampling_weight > 0 AND {is_finite('sampling_weight')}"
)
# Number of sampling units whose scores fit in one task's memory.
UNITS_PER_TASK = 50_000

_STRATUM_KEYS = ["stratum_id"]
_UNIT_KEYS = ["stratum_id", "unit_id"]


class ComplexSurveySample:
    """Valid responses joined to valid ``design`` rows, retaining every sampling unit.

    Units with no matching response were still sampled, so they contribute a score of zero.
    Estimates use ``features`` (default: all). Response validation always checks every answer.
    """

    def __init__(
        self,
        responses: DataFrame,
        design: DataFrame,
        survey: Questionnaire,
        features: Sequence[str] | None = None,
    ):
        self.survey = survey.select(features) if features else survey
        self.spark = responses.sparkSession
        self._responses = responses
        self._design = design
        self._whole_survey = survey

    def narrowed(self, features: Sequence[str]) -> ComplexSurveySample:
        """Return this sample restricted to ``features``, to avoid shuffling unused columns."""
        return ComplexSurveySample(
            self._responses, self._design, self._whole_survey, features
        )

    @locked_cached_property
    def _drawn(self) -> DataFrame:
        valid_df = pack_responses(
            valid_responses(self._responses, self._whole_survey), self.survey
        )
        return checkpoint(
            self._design.filter(VALID_DESIGN_FILTER).join(
                valid_df, "response_id", "left"
            )
        )

    @property
    def rows(self) -> DataFrame:
        return unpack_features(self._drawn, self.survey).filter("target IS NOT NULL")

    @locked_cached_property
    def _counts(self) -> dict[str, int]:
        """Counts that need no row shuffle. ``about_units`` is only used to size partitions."""
        is_valid = all_valid(self._responses, self._whole_survey.answers)
        response_counts_df = aggregate(
            self._responses, responses="count(*)", valid=f"count_if({is_valid})"
        )
        approx_units = f"approx_count_distinct(xxhash64({', '.join(_UNIT_KEYS)}))"
        sample_counts_df = aggregate(
            self._drawn, used="count(target)", about_units=approx_units
        )
        results = concurrently(
            self.spark,
            {"received": response_counts_df.first, "drawn": sample_counts_df.first},
        )
        return results["received"].asDict() | results["drawn"].asDict()

    @locked_cached_property
    def _strata_and_units(self) -> tuple[int, int]:
        """Exact stratum and unit counts. Requires a shuffle unless `variances` has cached them."""
        units_df = self._drawn.select(*_UNIT_KEYS).distinct()
        return aggregate(
            units_df, strata="count(DISTINCT stratum_id)", units="count(*)"
        ).first()

    @property
    def n(self) -> int:
        return self._counts["used"]

    @property
    def dof(self) -> int:
        num_strata, num_units = self._strata_and_units
        return num_units - num_strata

    @property
    def record(self) -> dict[str, int]:
        num_strata, num_units = self._strata_and_units
        return {
            "rows_used": self.n,
            "left_out_invalid": self._counts["responses"] - self._counts["valid"],
            "left_out_without_design": self._counts["valid"] - self.n,
            "strata": num_strata,
            "units": num_units,
        }

    def _unit_scores(self, factor: str, terms: Sequence[str]) -> DataFrame:
        """Return the weighted total of ``factor`` times each of the ``terms`` per sampling unit.

        A unit's few responses are scattered across partitions, so map-side aggregation would only
        widen each row to one column per term. Rows are shuffled bit-packed instead, except for
        skewed units large enough to overload a task.
        """
        sums = {
            f"score_{i}": f"coalesce(sum(factor * ({sql})), 0)"
            for i, sql in enumerate(terms)
        }

        def sum_by_unit(packed_df: DataFrame) -> DataFrame:
            rows = unpack_features(packed_df, self.survey)
            return aggregate(
                derive(rows, factor=f"sampling_weight * ({factor})"), _UNIT_KEYS, **sums
            )

        is_skewed = f"{salts_per_key(self._drawn, _UNIT_KEYS)} > 1"
        min_partitions = math.ceil(self._counts["about_units"] / UNITS_PER_TASK)
        num_partitions = max(min_partitions, shuffle_partitions(self.spark))
        unskewed_df = self._drawn.filter(f"NOT ({is_skewed})").repartition(
            num_partitions, *_UNIT_KEYS
        )
        return sum_by_unit(unskewed_df).union(
            sum_by_unit(self._drawn.filter(is_skewed))
        )

    def variances(self, factor: str, terms: Sequence[str]) -> np.ndarray:
        """Compute the diagonal of `covariance` without materialising the unit scores."""
        units_df = self._unit_scores(factor, terms)
        score_cols = units_df.columns[len(_UNIT_KEYS) :]
        variance_expr = (
            "if(count(*) > 1, count(*) * var_samp({0}), pow(sum({0}), 2))".format
        )
        strata_df = aggregate(
            units_df,
            _STRATUM_KEYS,
            units="count(*)",
            **{c: variance_expr(c) for c in score_cols},
        )
        sums = {name: f"sum({name})" for name in ["units", *score_cols]}
        totals = aggregate(strata_df, strata="count(*)", **sums).first()
        self._strata_and_units = totals.strata, totals.units or 0
        return np.array([totals[name] for name in score_cols])

    def covariance(self, factor: str, terms: Sequence[str]) -> np.ndarray:
        """Compute the sampling covariance of the weighted totals of ``factor`` times each term.

        A single-unit stratum has no within-stratum variance, so its deviation is taken from zero.
        """
        units_df = checkpoint(self._unit_scores(factor, terms))
        score_cols = units_df.columns[len(_UNIT_KEYS) :]
        centres = {
            f"centre_{name}": f"if(count(*) > 1, avg({name}), 0)" for name in score_cols
        }
        strata_df = aggregate(
            units_df,
            _STRATUM_KEYS,
            scale="count(*) / greatest(count(*) - 1, 1)",
            **centres,
        )
        deviations = [f"{name} - centre_{name}" for name in score_cols]
        return cross_products(
            lookup_join(units_df, strata_df, _STRATUM_KEYS), deviations, "scale"
        )

    def prevalence(self, level: float = DEFAULT_LEVEL) -> DataFrame:
        """Estimate weighted prevalence overall and by category, with logit confidence intervals."""
        variables = with_overall_variable(self.survey.coded)
        groups = aggregate_by_variable(
            self.rows,
            variables,
            ["value"],
            n="count(*)",
            positives="sum(target)",
            yes="sum(sampling_weight * target)",
            no="sum(sampling_weight * (1 - target))",
        ).collect()
        rows, score_exprs = [], []
        for name, code, n, positives, pos_weight, neg_weight in groups:
            category = OVERALL_VARIABLE if name == OVERALL_VARIABLE else str(int(code))
            rows.append(
                (
                    name,
                    category,
                    n,
                    pos_weight + neg_weight,
                    positives / n,
                    pos_weight / (pos_weight + neg_weight),
                )
            )
            residual = f"(target - {literal(pos_weight / (pos_weight + neg_weight))}) / {literal(pos_weight + neg_weight)}"
            score_exprs.append(
                f"if({variables[name]} = {literal(code)}, {residual}, 0)"
            )
        std_errors = np.sqrt(self.variances("1", score_exprs)) if score_exprs else ()
        estimates_df = create_small_df(
            self.spark,
            ((*row, std_error) for row, std_error in zip(rows, std_errors)),
            "feature string, category string, n bigint, weight_total double, "
            "unweighted_share double, estimate double, std_error double",
        )
        with_dof_df = derive(
            estimates_df, std_error=zero_if_negligible("std_error"), dof=f"{self.dof}L"
        )
        logit_std_error = "try_divide(std_error, estimate * (1 - estimate))"
        ci_bound = (
            "try_divide(estimate, estimate + (1 - estimate) * exp({}margin))".format
        )
        return derive(
            with_dof_df,
            margin=f"{t_critical_value(level, 'dof')} * {logit_std_error}",
            ci_lower=ci_bound("+"),
            ci_upper=ci_bound("-"),
        ).drop("margin")

    def regression(self, level: float = DEFAULT_LEVEL) -> DataFrame:
        """Fit a weighted logistic regression on all features.

        Reports sandwich standard errors and t-based confidence intervals.
        """
        features = self.survey.feature_names
        # Normalise weights by their mean. This affects neither estimates nor standard errors.
        mean_weight = literal(
            aggregate(self.rows, mean="avg(sampling_weight)").first().mean or 1.0
        )
        weighted_df = derive(
            self.rows,
            negatives=f"(1 - target) * sampling_weight / {mean_weight}",
            positives=f"target * sampling_weight / {mean_weight}",
        )
        (fit,) = fit_logits(weighted_df, features, {"weighted": LogitSpec()}).values()
        if not fit.converged:
            raise ModelTrainingError(
                "The weighted likelihood has no unique finite maximum."
            )
        coefficients, bread = fit.in_original_units()
        fitted = logistic_probability(features, map(literal, coefficients))
        meat = self.covariance(f"(target - {fitted}) / {mean_weight}", ["1", *features])
        estimates_df = create_small_df(
            self.spark,
            zip(
                [INTERCEPT, *features],
                coefficients,
                np.sqrt(np.diag(bread @ meat @ bread)),
            ),
            "term string, coefficient double, std_error double",
        )
        with_dof_df = project(
            estimates_df,
            "term",
            f"{self.n}L AS n",
            "coefficient",
            "std_error",
            dof=f"{self.dof}L",
        )
        return derive(
            with_dof_df,
            margin=f"std_error * {t_critical_value(level, 'dof')}",
            p_value=t_p_value(
                "try_divide(coefficient, std_error)", "if(dof > 0, dof, NULL)"
            ),
            odds_ratio="exp(coefficient)",
            ci_lower="exp(coefficient - margin)",
            ci_upper="exp(coefficient + margin)",
        ).drop("margin")
