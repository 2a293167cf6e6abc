"""Schema and answer validation. Checks report problems or raise, and never modify values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from cohortwise.errors import DataValidationError, MissingColumnError
from cohortwise.functions.rules import is_finite, is_legal, is_valid_for, is_missing
from cohortwise.functions.sql import (
    aggregate,
    all_of,
    array_of,
    derive,
    literal,
    literal_array,
    is_in,
    project,
    struct_of,
)
from cohortwise.operators.cells import CATEGORY
from cohortwise.operators.variants import VARIANT, filter_invalid_responses
from cohortwise.questionnaire import Questionnaire, Variable


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise if any of ``columns`` is missing or duplicated."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(f"The table lacks the columns {missing}.")
    occurrences = Counter(name.lower() for name in df.columns)
    duplicates = [name for name in columns if occurrences[name.lower()] > 1]
    if duplicates:
        raise DataValidationError(
            f"The table has the columns {duplicates} more than once."
        )


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise if any of ``columns`` is missing, duplicated or not of a numeric type."""
    require_columns(df, columns)
    non_numeric = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise DataValidationError(f"The columns {non_numeric} are not numeric.")


def require_training_rows(
    df: DataFrame, features: Sequence[str], weight: str = "1L", target: str = "target"
) -> tuple[int, int, int]:
    """Validate training data and return the row count and weighted negative and positive counts."""
    require_numeric(df, [*features, target])
    is_valid = all_of([f"{target} IN (0, 1)", *map(is_finite, features)])
    counts = aggregate(
        df,
        size="count(*)",
        sound=f"count_if({is_valid})",
        negatives=f"sum(if({target} = 0, {weight}, 0))",
        positives=f"sum(if({target} = 1, {weight}, 0))",
    ).first()
    if counts.sound < counts.size:
        raise DataValidationError(
            f"{counts.size - counts.sound} rows have a missing or infinite feature, "
            "or a target other than 0 and 1."
        )
    require_both_classes(counts.negatives, counts.positives)
    return counts.size, counts.negatives, counts.positives


def require_both_classes(negatives: float | None, positives: float | None) -> None:
    if not (negatives and positives):
        raise DataValidationError(
            f"Both classes are needed; there are {negatives or 0:.0f} negatives "
            f"and {positives or 0:.0f} positives."
        )


def codebook_variables(codebook: DataFrame, names: Sequence[str]) -> list[Variable]:
    """Load validation rules for ``names`` from the codebook. Unlisted variables get no rules."""
    variables_by_name = {}
    for row in codebook.filter(is_in("variable_name", names)).take(len(names) + 1):
        if row.variable_name in variables_by_name:
            raise DataValidationError(
                f"The codebook lists {row.variable_name!r} twice."
            )
        codes = row.allowed_values
        variables_by_name[row.variable_name] = Variable(
            row.variable_name,
            row.analytical_type,
            (
                None
                if codes is None
                else tuple(code for code in codes if code is not None)
            ),
            row.min_value,
            bool(row.min_excluded),
            row.max_value,
            bool(row.integer_only),
        )
    return [variables_by_name.get(name, Variable(name)) for name in names]


def check_variables(
    df: DataFrame, variables: Sequence[Variable], weight: str = "1L"
) -> DataFrame:
    """Count the missing, invalid and valid answers for each variable."""
    require_numeric(df, [variable.name for variable in variables])
    sum_exprs = {"all_rows": weight}
    for variable in variables:
        sum_exprs[f"missing_{variable.name}"] = (
            f"if({is_missing(variable.name)}, {weight}, 0L)"
        )
        sum_exprs[f"legal_{variable.name}"] = f"if({is_legal(variable)}, {weight}, 0L)"
    report_expr = array_of(
        struct_of(
            variable_name=literal(name),
            missing_count=f"missing_{name}",
            invalid_count=f"all_rows - missing_{name} - legal_{name}",
            valid_count=f"legal_{name}",
            is_valid=f"legal_{name} = all_rows",
        )
        for name in (variable.name for variable in variables)
    )
    totals = aggregate(
        df, **{name: f"coalesce(sum({sql}), 0)" for name, sql in sum_exprs.items()}
    )
    return totals.selectExpr(f"inline({report_expr})")


def validation_summary(
    cells: DataFrame, duplicate_stats: DataFrame, survey: Questionnaire
) -> DataFrame:
    """Report errors and warnings per variant in ``duplicate_stats``. Only errors invalidate it."""
    is_valid = is_valid_for(survey.answers, "variable", "value")
    column_stats = aggregate(
        cells,
        [VARIANT, "variable"],
        missing="sum(if(value IS NULL, n, 0))",
        invalid=f"sum(if(value IS NULL OR {is_valid}, 0, n))",
    )
    variant_stats = aggregate(
        column_stats,
        [VARIANT],
        variables="array_sort(collect_list(struct(variable, missing, invalid)))",
    )
    message_expr = (
        "format_string('%s: %d missing, %d invalid', v.variable, v.missing, v.invalid)"
    )
    errors_expr = f"transform(filter(variables, v -> v.missing + v.invalid > 0), v -> {message_expr})"
    warnings = [
        "if(duplicate_rows > 0, 'Some profiles are repeated; they have been kept.', NULL)",
        "if((negatives = 0) != (positives = 0), 'Only one class occurs.', NULL)",
    ]
    return project(
        duplicate_stats.join(variant_stats, VARIANT, "left"),
        VARIANT,
        "row_count",
        "duplicate_rows",
        errors=f"if(row_count = 0, array('There are no rows.'), {errors_expr})",
        is_valid="size(errors) = 0",
        warnings=f"array_compact({array_of(warnings)})",
        variables="variables",
    )


def observed_codes(cells: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """List the observed codes of each categorical variable, and which of them are undefined."""
    flagged_df = derive(
        cells,
        observed="n > 0 AND value IS NOT NULL",
        unexpected=f"observed AND NOT {is_valid_for(variables, 'variable', 'value')}",
    )

    def format_codes(condition: str) -> str:
        values = f"array_sort(collect_set(if({condition}, value, NULL)))"
        return f"array_join(transform({values}, value -> {CATEGORY}), ',')"

    return aggregate(
        flagged_df,
        ["variable"],
        missing_count="sum(if(value IS NULL, n, 0))",
        unexpected_count="sum(if(unexpected, n, 0))",
        observed_values=format_codes("observed"),
        unexpected_values=format_codes("unexpected"),
    )


def range_check(cells: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Count missing, out-of-range, fractional and boundary values for each integer variable."""
    bounds = ", ".join(f"{literal(v.name)}, {literal_array(v.span)}" for v in variables)
    in_range = "value BETWEEN ends[0] AND ends[1]"
    return aggregate(
        derive(cells, ends=f"map({bounds})[variable]"),
        ["variable"],
        missing_count="sum(if(value IS NULL, n, 0))",
        out_of_range_count=f"sum(if(NOT {in_range}, n, 0))",
        fractional_count=f"sum(if({in_range} AND value != rint(value), n, 0))",
        at_minimum_count="sum(if(value = ends[0], n, 0))",
        at_maximum_count="sum(if(value = ends[1], n, 0))",
    )


def get_quarantined_responses(responses: DataFrame, survey: Questionnaire) -> DataFrame:
    """Return invalid responses unmodified, with the names of the columns that failed validation."""
    violations = array_of(
        f"if({is_legal(v)}, NULL, {struct_of(name=literal(v.name), missing=is_missing(v.name))})"
        for v in survey.answers
    )
    return derive(
        derive(
            filter_invalid_responses(responses, survey),
            faults=f"array_compact({violations})",
        ),
        missing_columns="array_join(filter(faults, fault -> fault.missing).name, ',')",
        invalid_columns="array_join(filter(faults, fault -> NOT fault.missing).name, ',')",
        fault_count="size(faults)",
    ).drop("faults")
