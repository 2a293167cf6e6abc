"""Order-independent table checksums as SQL aggregates.

Each combines two independently seeded 64-bit row hashes. Partial aggregates merge in any order.
"""

from __future__ import annotations


def _row_hashes(row_expr: str) -> list[str]:
    return [f"xxhash64({seed}, {row_expr})" for seed in (1, 2)]


def set_digest(row_expr: str) -> str:
    """Build an XOR checksum. Rows must be distinct, because duplicate pairs cancel out."""
    xor_exprs = (f"string(bit_xor({h}))" for h in _row_hashes(row_expr))
    return f"concat_ws(':', {', '.join(xor_exprs)})"


def multiset_digest(row_expr: str, count_expr: str | None = None) -> str:
    """Build a checksum that allows duplicates, weighting each row by ``count_expr`` if given."""
    weight = f" * CAST({count_expr} AS DECIMAL(18))" if count_expr else ""
    sum_exprs = (
        f"string(sum(CAST({h} AS DECIMAL(19)){weight}))" for h in _row_hashes(row_expr)
    )
    return f"concat_ws(':', {', '.join(sum_exprs)})"
