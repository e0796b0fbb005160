"""Column expressions that keep analyses inside Spark's generated code."""

from sparkfolio.functions.dates import (
    MONTH_NAMES,
    add_years_clamped,
    months_between_starts,
    period_start,
    shift_period,
    summer_month_name,
)
from sparkfolio.functions.numeric import (
    div_round,
    floor_to_multiple,
    round_half_even_int,
    round_to_multiple,
)
from sparkfolio.functions.text import (
    PERCENT_PATTERN,
    clean_code,
    code_point_length,
    contains_any_ci,
    is_not_applicable,
    label_bands,
    parse_percent,
)

__all__ = [
    "MONTH_NAMES", "add_years_clamped", "months_between_starts", "period_start",
    "shift_period", "summer_month_name", "div_round",
    "floor_to_multiple", "round_half_even_int",
    "round_to_multiple", "clean_code", "code_point_length",
    "contains_any_ci", "is_not_applicable", "label_bands", "parse_percent", "PERCENT_PATTERN",
]
