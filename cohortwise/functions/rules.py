"""Variable validation rules as SQL predicates. Both null and NaN count as missing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from cohortwise.functions.sql import all_of, literal, is_in
from cohortwise.questionnaire import Variable, binary


def is_missing(value: str) -> str:
    return f"({value} IS NULL OR isnan({value}))"


def is_finite(value: str) -> str:
    return f"abs(double({value})) < double('inf')"


def as_number(value: str) -> str:
    """Cast an answer to double, returning null if it is missing."""
    return f"nanvl(double({value}), NULL)"


def nan_to_null(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Return expressions that replace NaN with null in ``columns``, preserving their types."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    return {
        name: f"nanvl({name}, NULL)" if name in float_cols else name for name in columns
    }


def _rule_predicate(
    variable: Variable, value: str, is_integral_type: bool = False
) -> str:
    """Express the rules as simple comparisons for Parquet predicate pushdown. NaN fails them."""
    conditions = []
    require_integer = variable.integer_only
    codes = sorted(set(variable.allowed or ()))
    if (
        codes
        and codes[-1] - codes[0] == len(codes) - 1
        and (is_integral_type or len(codes) > 2)
    ):
        conditions += [f"{value} >= {codes[0]}", f"{value} <= {codes[-1]}"]
        require_integer = True
    elif variable.allowed is not None:
        conditions.append(is_in(value, codes))
        require_integer = False
    elif not variable.span:
        conditions.append(is_finite(value))
    if variable.minimum is not None:
        operator = ">" if variable.minimum_excluded else ">="
        conditions.append(f"{value} {operator} {literal(variable.minimum)}")
    if variable.maximum is not None:
        conditions.append(f"{value} <= {literal(variable.maximum)}")
    if require_integer and not is_integral_type:
        conditions.append(f"{value} = rint({value})")
    return all_of(conditions)


def is_legal(variable: Variable, value: str | None = None) -> str:
    """Return a predicate that is true if the answer is present and valid; it is never null."""
    return f"(({_rule_predicate(variable, value or variable.name)}) IS TRUE)"


def is_valid_for(variables: Iterable[Variable], name_col: str, value: str) -> str:
    """Apply `is_legal` for the variable named in ``name_col``; unknown variables yield null."""
    names_by_rule = defaultdict(list)
    for variable in variables:
        names_by_rule[is_legal(variable, value)].append(variable.name)
    cases = (
        f"WHEN {is_in(name_col, names)} THEN {rule}"
        for rule, names in names_by_rule.items()
    )
    return f"CASE {' '.join(cases)} END"


def is_invalid(variable: Variable) -> str:
    """Return a predicate that is true if the answer is present but violates a rule."""
    return f"(NOT {is_missing(variable.name)} AND NOT {is_legal(variable)})"


def _integral_columns(df: DataFrame) -> set[str]:
    return {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }


def nullify_invalid_answers(
    df: DataFrame, variables: Iterable[Variable]
) -> dict[str, str]:
    """Return an expression for each variable that replaces invalid answers with null."""
    int_cols = _integral_columns(df)
    return {
        v.name: f"if({_rule_predicate(v, v.name, v.name in int_cols)}, {v.name}, NULL)"
        for v in variables
    }


def all_valid(df: DataFrame, variables: Sequence[Variable]) -> str:
    """Return a predicate that is true if every answer in a row is valid, else false or null.

    Nearly every scan starts with this filter, so the binary answers share one comparison. This
    keeps the generated method for the whole stage small enough for the JVM to JIT-compile.
    """
    int_cols = _integral_columns(df)
    binary_cols = [
        v.name for v in variables if v.name in int_cols and v == binary(v.name)
    ]
    conditions = (
        [f"shiftright({' | '.join(binary_cols)}, 1) = 0"] if binary_cols else []
    )
    other_variables = [v for v in variables if v.name not in binary_cols]
    conditions += [
        _rule_predicate(v, v.name, v.name in int_cols) for v in other_variables
    ]
    return f"({all_of(conditions)})"
