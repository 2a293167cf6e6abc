"""Build the cell table: a frequency table of each variable's values per group.

All variables are counted in a single scan, with partial aggregation before the shuffle. Nearly
every descriptive table and statistical test is then a cheap computation over these cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.rules import as_number
from cohortwise.functions.sql import (
    aggregate,
    array_of,
    derive,
    literal,
    literal_array,
    is_in,
    project,
    cross_join_values,
    create_small_df,
)
from cohortwise.operators.variants import CLEAN_VARIANTS, VARIANT, VARIANT_WEIGHTS
from cohortwise.questionnaire import Questionnaire

Variables = Sequence[str] | Mapping[str, str]

# Format a cell's value as a string: integer codes have no decimal point, and null is 'Missing'.
CATEGORY = (
    "CASE WHEN value IS NULL THEN 'Missing' "
    "WHEN value = try_cast(value AS BIGINT) THEN string(try_cast(value AS BIGINT)) "
    "ELSE string(value) END"
)


def variable_expressions(variables: Variables) -> list[str]:
    return list(variables.values() if isinstance(variables, Mapping) else variables)


def aggregate_by_variable(
    rows: DataFrame, variables: Variables, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Unpivot variables into a ``value`` column (null if missing) and aggregate in one scan.

    ``variables`` is a list of columns or a mapping of names to expressions. The result contains
    ``variable``, the ``keys`` (which may include ``value``) and the aggregates.
    """
    expressions = variable_expressions(variables)
    values = array_of(expressions)
    # Group integer codes without casting, which is faster. The output values are still doubles.
    if rows.selectExpr(values).dtypes[0][1] != "array<int>":
        values = array_of(map(as_number, expressions))
    long_df = rows.selectExpr("*", f"posexplode({values}) AS (variable_no, value)")
    return aggregate(long_df, ["variable_no", *keys], **aggregates).selectExpr(
        f"{literal_array(variables)}[variable_no] AS variable",
        *("double(value) AS value" if key == "value" else key for key in keys),
        *aggregates,
    )


def count_values(
    rows: DataFrame, variables: Variables, by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Return the row count ``n`` grouped by ``variable``, ``by`` and ``value``."""
    return aggregate_by_variable(rows, variables, [*by, "value"], n=f"sum({weight})")


def unpivot_variants(counts_df: DataFrame, variants: Sequence[str]) -> DataFrame:
    """Unpivot per-variant count columns into one row per variant, dropping zero counts."""
    stack_args = ", ".join(f"{literal(variant)}, {variant}" for variant in variants)
    return counts_df.selectExpr(
        f"* EXCEPT ({', '.join(variants)})",
        f"stack({len(variants)}, {stack_args}) AS ({VARIANT}, n)",
    ).filter("n > 0")


def count_values_by_variant(
    patterns: DataFrame,
    variables: Variables,
    by: Sequence[str] = (),
    variants: Sequence[str] = CLEAN_VARIANTS,
) -> DataFrame:
    """Count values for several dataset variants at once, from distinct profiles or patterns."""
    sums = {variant: f"sum({VARIANT_WEIGHTS[variant]})" for variant in variants}
    return unpivot_variants(
        aggregate_by_variable(patterns, variables, [*by, "value"], **sums), variants
    )


def only(cells: DataFrame, variables: Iterable[str]) -> DataFrame:
    return cells.filter(is_in("variable", variables))


def documented_codes(code_labels: DataFrame, variables: Iterable[str]) -> DataFrame:
    """Return ``variable``, ``value`` and ``label`` from the label table for the given variables."""
    codes = project(
        code_labels,
        variable="variable_name",
        value="double(answer_code)",
        label="code_label",
    )
    return only(codes, variables)


def valid_codes(
    spark: SparkSession, survey: Questionnaire, variables: Iterable[str]
) -> DataFrame:
    """Return the questionnaire's allowed codes in the `documented_codes` schema, labels null."""
    codes = [
        (name, float(code), None) for name in variables for code in survey[name].allowed
    ]
    return create_small_df(spark, codes, "variable string, value double, label string")


def fill_missing_cells(
    cells: DataFrame, codes: DataFrame, **groups: Iterable
) -> DataFrame:
    """Append a zero-count row per code and group so that unobserved codes are still reported."""
    zero_counts_df = derive(cross_join_values(codes, **groups), n="0L")
    return cells.unionByName(zero_counts_df, allowMissingColumns=True)


def fill_missing_variables(
    cells: DataFrame, variables: Iterable[str], **groups: Iterable
) -> DataFrame:
    """Append a zero-count row per variable and group so that every variable is reported."""
    variables_df = create_small_df(
        cells.sparkSession, zip(variables), "variable string"
    )
    return fill_missing_cells(cells, variables_df, **groups)


def class_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot class counts into ``negatives`` and ``positives`` columns per variable and value."""
    label_agg = {"label": "max(label)"} if "label" in cells.columns else {}
    return aggregate(
        cells,
        [*by, "variable", "value"],
        negatives="sum(if(target = 0, n, 0))",
        positives="sum(if(target = 1, n, 0))",
        **label_agg,
    )
