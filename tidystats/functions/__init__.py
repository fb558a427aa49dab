"""Column expressions shared by the operators."""

from tidystats.functions.numeric import (
    pct_change,
    round_half_even,
    round_half_up,
    safe_div,
)
from tidystats.functions.text import blank_to_null, utrim

__all__ = [
    "pct_change", "round_half_even", "round_half_up", "safe_div",
    "blank_to_null", "utrim",
    
]
