"""Column expressions and small DataFrame helpers."""

from feedlens.functions.columns import (
    is_missing,
    lenient_timestamp,
    round_half_even,
)
from feedlens.functions.ranking import with_position

__all__ = [
    "is_missing",
    "lenient_timestamp",
    "round_half_even",
    "with_position",
]
