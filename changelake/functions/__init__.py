"""Scalar column functions: dates and time zones, exact money, salted hashes."""

from changelake.functions.dates import (
    arrival_date,
    lake_partition,
    month_start,
    previous_day,
    run_date_minus_one,
)
from changelake.functions.money import cents, cents_to_amount, exact_sum, line_total

__all__ = [
    "arrival_date",
    "cents",
    "cents_to_amount",
    "exact_sum",
    "lake_partition",
    "month_start",
    "previous_day",
    "run_date_minus_one",
]
