"""Column expressions shared by the reports: exact money arithmetic, names and dates."""

from encore.functions.money import mean_of, percent, ratio, round_half_up, to_decimal
from encore.functions.dates import day_span, days_fraction, months_before, month_start

__all__ = [
    "mean_of", "percent", "ratio", "round_half_up", "to_decimal",
    
    "day_span", "days_fraction", "months_before", "month_start",
]
