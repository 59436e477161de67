"""Column expressions shared by the operators: seeded row hashes and safe ratios."""

from prunewood.functions.columns import quoted, ratio_or_zero, row_hash

__all__ = ["quoted", "ratio_or_zero", "row_hash"]
