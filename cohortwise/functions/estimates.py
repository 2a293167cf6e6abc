"""SQL expressions for estimates derived from counts or model coefficients."""

from __future__ import annotations

from collections.abc import Iterable

from cohortwise.functions.distributions import normal_critical_value
from cohortwise.functions.sql import literal

DEFAULT_LEVEL = 0.95
CONFUSION_COUNTS = [
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
]


def percent(numerator: str, denominator: str) -> str:
    return f"try_divide(100D * ({numerator}), {denominator})"


def divide_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def wilson_interval(
    successes: str, total: str, level: float = DEFAULT_LEVEL
) -> dict[str, str]:
    """Return the Wilson score interval for a proportion.

    The lower bound is exactly 0 with no successes, and the upper bound is exactly 1 with no
    failures. Both are null if there are no trials.
    """
    z = normal_critical_value(level)
    k, n = f"double({successes})", f"double({total})"
    centre = f"{k} + {literal(z * z / 2)}"
    margin = f"{literal(z)} * sqrt({k} * ({n} - {k}) / {n} + {literal(z * z / 4)})"

    def build_bound(edge_count: str, edge_bound: str, sign: str) -> str:
        bound = f"({centre} {sign} {margin}) / ({n} + {literal(z * z)})"
        return (
            f"CASE WHEN {n} > 0 THEN if({k} = {edge_count}, {edge_bound}, {bound}) END"
        )

    return {
        "ci_lower": build_bound("0", "0D", "-"),
        "ci_upper": build_bound(n, "1D", "+"),
    }


def odds_ratio_interval(
    log_odds: str, std_error: str, level: float = DEFAULT_LEVEL
) -> dict[str, str]:
    """Return the Wald interval for an odds ratio, assuming its log is normally distributed."""
    margin = f"{literal(normal_critical_value(level))} * {std_error}"
    return {
        "ci_lower": f"exp({log_odds} - {margin})",
        "ci_upper": f"exp({log_odds} + {margin})",
    }


def logistic_probability(terms: Iterable[str], weights: Iterable[str]) -> str:
    """Return a logistic model's predicted probability.

    ``weights`` holds the intercept followed by one coefficient per term.
    """
    log_odds = " + ".join(
        f"{term} * {weight}" for term, weight in zip(["1", *terms], weights)
    )
    return f"1D / (1D + exp(-({log_odds})))"


def confusion_metrics() -> dict[str, str]:
    """Return classification metrics from confusion matrix counts, using 0 on division by zero."""
    correct = "true_positives + true_negatives"
    incorrect = "false_positives + false_negatives"
    return {
        "accuracy": divide_or_zero(correct, f"{correct} + {incorrect}"),
        "precision": divide_or_zero(
            "true_positives", "true_positives + false_positives"
        ),
        "recall": divide_or_zero("true_positives", "true_positives + false_negatives"),
        "specificity": divide_or_zero(
            "true_negatives", "true_negatives + false_positives"
        ),
        "f1": divide_or_zero("2 * true_positives", f"2 * true_positives + {incorrect}"),
    }
