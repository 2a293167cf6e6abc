"""SQL helpers for the text operators, and column packing to avoid name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwise.functions.sql import derive, literal, project

TEXT = "coalesce(string(text), '')"
PAYLOAD_COL = "carried"


def digest(text: str) -> str:
    """Build SQL for a 16-byte string hash, wide enough to use as a key at any corpus size."""
    return f"unhex(substr(sha2({text}, 256), 1, 32))"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Use this instead of referencing a column inside a lambda, where the optimizer may inline the
    column's expression and re-evaluate it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def index_range(count: str) -> str:
    """Build SQL for the array of integers in ``[0, count)``, which is empty if ``count <= 0``."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def pack_columns(rows: DataFrame, /, **working_cols: str) -> DataFrame:
    """Pack all columns into one struct alongside ``working_cols`` to avoid name collisions."""
    return project(rows, **{PAYLOAD_COL: "struct(*)"}, **working_cols)


def unpack_columns(rows: DataFrame, /, **result_cols: str) -> DataFrame:
    """Restore packed columns. Each result column replaces one of the same name or is appended."""
    columns = {}
    for name in rows.schema[PAYLOAD_COL].dataType.names:
        escaped = name.replace("`", "``")
        columns[name.lower() if name.lower() in result_cols else escaped] = (
            f"{PAYLOAD_COL}.`{escaped}`"
        )
    return project(rows, **(columns | result_cols))


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by content hash."""
    hash_range = 2**53
    fraction = min(1.0, 2 * max_rows / max(rows.count(), 1))
    hashed = derive(rows, sample_draw=f"pmod(xxhash64(struct(*)), {hash_range})")
    candidates = hashed.filter(f"sample_draw < {literal(fraction * hash_range)}")
    return candidates.orderBy("sample_draw").limit(max_rows).drop("sample_draw")
