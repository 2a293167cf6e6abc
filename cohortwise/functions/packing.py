"""Lossless bit-packed keys for grouping and joining on entire rows of answers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortwise.functions.rules import all_valid, as_number
from cohortwise.functions.sql import aggregate, array_of, derive, project
from cohortwise.questionnaire import Variable

PACKED_COL = "packed_answers"
OUT_OF_RANGE_COL = "stray_answers"
KEY_BITS = 62


@dataclass(frozen=True)
class BitField:
    """The minimum value, bit offset and bit width of one answer in the packed key."""

    lowest: int
    shift: int
    width: int

    @property
    def mask(self) -> int:
        return ((1 << self.width) - 1) << self.shift

    def encode(self, value: str) -> str:
        return f"shiftleft(bigint({value}){self._offset('-')}, {self.shift})"

    def decode(self) -> str:
        return f"(shiftright({PACKED_COL} & {self.mask}L, {self.shift}){self._offset('+')})"

    def _offset(self, sign: str) -> str:
        return f" {sign} ({self.lowest})" if self.lowest else ""


class BitPacker:
    """Losslessly packs a row's bounded integer answers into one BIGINT.

    The remaining answers, listed in ``loose``, stay as separate key columns. The health survey's
    21 features become two columns, which makes shuffling entire feature vectors cheap. Unlike a
    hash, the key is collision-free and can be decoded back into the answers.
    """

    def __init__(self, variables: Sequence[Variable]):
        self.variables = tuple(variables)
        self.fields: dict[str, BitField] = {}
        self.loose: list[str] = []
        used_bits = 0
        for variable in reversed(self.variables):
            span = variable.span
            width = max(1, (span[1] - span[0]).bit_length()) if span else None
            if width and used_bits + width <= KEY_BITS:
                self.fields[variable.name] = BitField(span[0], used_bits, width)
                used_bits += width
            else:
                self.loose.insert(0, variable.name)

    @property
    def key(self) -> list[str]:
        return [PACKED_COL, *self.loose]

    def pack(self) -> dict[str, str]:
        """Return the key column expressions, assuming every answer is valid."""
        packed = (
            " | ".join(field.encode(name) for name, field in self.fields.items())
            or "0L"
        )
        return {PACKED_COL: packed, **{name: f"double({name})" for name in self.loose}}

    @property
    def key_of_any(self) -> list[str]:
        return [*self.key, OUT_OF_RANGE_COL]

    def pack_any(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Select ``keep_cols`` and the `key_of_any` columns from unvalidated rows.

        The rare rows with missing or invalid answers fall back to a string key, in which missing
        values compare equal. Key columns are never null.
        """
        float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
        # Add zero to normalise -0.0 to 0.0; they are equal but would produce different strings.
        answers = array_of(
            f"{as_number(v.name)} + 0D" if v.name in float_cols else f"double({v.name})"
            for v in self.variables
        )
        key_exprs = {name: f"if(fits, {sql}, -1)" for name, sql in self.pack().items()}
        flagged_df = derive(df, fits=f"{all_valid(df, self.variables)} IS TRUE")
        return project(
            flagged_df,
            *keep_cols,
            **key_exprs,
            **{OUT_OF_RANGE_COL: f"if(fits, '', string({answers}))"},
        )

    def unpack(self) -> dict[str, str]:
        """Return expressions that decode the packed answers: codes as INT, quantities as DOUBLE."""
        return {
            v.name: f"{'int' if v.allowed else 'double'}({self.fields[v.name].decode()})"
            for v in self.variables
            if v.name in self.fields
        }


def infer_bit_widths(df: DataFrame) -> dict[str, int]:
    """Return the bit width of each column that contains only non-negative integers."""
    mask_sql = "bit_or(if({0} = floor({0}), bigint(floor({0})), -1L))"
    masks = aggregate(
        df, **{name: mask_sql.format(name) for name in df.columns}
    ).first()
    return {
        name: max(1, mask.bit_length())
        for name, mask in masks.asDict().items()
        if mask is not None and mask >= 0
    }


def pack_sort_keys(
    df: DataFrame, widths: Mapping[str, int]
) -> tuple[DataFrame, dict[str, str]]:
    """Pack adjacent integer columns into fewer sort keys, preserving the sort order.

    ``widths`` comes from `infer_bit_widths`. Returns the packed DataFrame and the SQL expressions
    that restore each column with its original type.
    """
    groups: list[list[str]] = []
    for name in df.columns:
        if (
            groups
            and sum(widths.get(col, KEY_BITS) for col in [*groups[-1], name])
            <= KEY_BITS
        ):
            groups[-1].append(name)
        else:
            groups.append([name])
    dtypes = dict(df.dtypes)
    pack_exprs = {}
    unpack_exprs = {}
    for index, group in enumerate(groups):
        key_col, parts = f"word_{index}", []
        if len(group) == 1:
            pack_exprs[key_col], unpack_exprs[group[0]] = group[0], key_col
            continue
        shift = sum(widths[name] for name in group)
        for name in group:
            shift -= widths[name]
            parts.append(f"shiftleft(bigint({name}), {shift})")
            field = f"shiftright({key_col}, {shift}) & {2 ** widths[name] - 1}L"
            unpack_exprs[name] = f"CAST({field} AS {dtypes[name]})"
        pack_exprs[key_col] = " | ".join(parts)
    return project(df, **pack_exprs), unpack_exprs
