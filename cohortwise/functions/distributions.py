"""Tail probabilities and quantiles as SQL expressions.

The incomplete gamma and beta functions come from Commons Math, which ships with Spark. Upper
tails are computed directly: ``1 - cdf`` would round every p-value below 1e-16 to 0.
"""

from __future__ import annotations

import math
import numbers
from statistics import NormalDist

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.rules import is_finite
from cohortwise.functions.sql import all_of, literal

MIN_P_VALUE = 1e-300
# Beyond this many degrees of freedom the tails no longer change, but rounding error still grows.
MAX_DOF = 1e10
BISECTION_STEPS = 60


def validate_level(level: float) -> float:
    """Validate that a confidence or significance level is strictly between 0 and 1."""
    if not isinstance(level, numbers.Real) or not 0 < level < 1:
        raise InvalidParameterError(
            f"A level lies strictly between 0 and 1, not {level!r}."
        )
    return float(level)


def _call_special_function(class_name: str, method: str, *args: str) -> str:
    args_sql = ", ".join(f"double({arg})" for arg in args)
    call = f"reflect('org.apache.commons.math3.special.{class_name}', '{method}', {args_sql})"
    return f"CASE WHEN {all_of(map(is_finite, args))} THEN double({call}) END"


def _zero_on_underflow(p_value: str) -> str:
    return f"transform(array({p_value}), p -> if(p < {literal(MIN_P_VALUE)}, 0D, p))[0]"


def _f_upper_tail(statistic: str, dof_num: str, dof_denom: str) -> str:
    capped_dof = (
        f"if({dof_denom} > {literal(MAX_DOF)}, {literal(MAX_DOF)}, {dof_denom})"
    )
    x = f"try_divide({capped_dof}, {capped_dof} + ({dof_num}) * ({statistic}))"
    return _call_special_function(
        "Beta", "regularizedBeta", x, f"{capped_dof} / 2", f"({dof_num}) / 2"
    )


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Return the upper-tail probability of the chi-square distribution."""
    return _zero_on_underflow(
        _call_special_function(
            "Gamma", "regularizedGammaQ", f"({dof}) / 2", f"({statistic}) / 2"
        )
    )


def f_p_value(statistic: str, dof_num: str, dof_denom: str) -> str:
    """Return the upper-tail probability of the F distribution."""
    return _zero_on_underflow(_f_upper_tail(statistic, dof_num, dof_denom))


def normal_p_value(z: str) -> str:
    """Return the two-sided p-value under the standard normal distribution."""
    return chi_square_p_value(f"pow({z}, 2)", "1")


def t_p_value(t: str, dof: str) -> str:
    """Return the two-sided p-value under Student's t distribution."""
    return f_p_value(f"pow({t}, 2)", "1", dof)


def normal_critical_value(level: float) -> float:
    """Return the two-sided critical z value for confidence ``level``."""
    return NormalDist().inv_cdf(0.5 + validate_level(level) / 2)


def t_critical_value(level: float, dof: str) -> str:
    """Return the two-sided critical t value for confidence ``level`` and any ``dof`` >= 1.

    Uses bisection, bounded by the critical values at infinite and at one degree of freedom.
    """
    lower = normal_critical_value(level)
    width = math.tan(math.pi * level / 2) - lower
    midpoint = f"(found + {literal(width)} / pow(2, halvings))"
    too_low = f"{_f_upper_tail(f'pow({midpoint}, 2)', '1', dof)} > {literal(1 - level)}"
    return (
        f"CASE WHEN {dof} > 0 THEN aggregate(sequence(1, {BISECTION_STEPS}), {literal(lower)}, "
        f"(found, halvings) -> if({too_low}, {midpoint}, found)) END"
    )
