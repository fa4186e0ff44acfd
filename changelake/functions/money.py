"""Exact money arithmetic on double-typed amounts.

Amounts arrive as doubles. Each one is rounded to cents and carried as a bigint count of cents,
so sums are exact and stay on Spark's fast fixed-width aggregation path. Amounts that are no number,
infinite or beyond what a bigint of cents holds (about 9e16) count as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount) -> Column:
    """An amount rounded half-up to cents, as a bigint number of cents."""
    return F.round(F.round(_col(amount), 2) * 100).try_cast("long")


def cents_to_amount(total_cents) -> Column:
    """A bigint number of cents back to a double amount, without losing exactness first."""
    return (_col(total_cents).cast("decimal(38,0)") / F.lit(100)).cast("double")


def exact_sum(amount) -> Column:
    """Sum of amounts rounded to cents, exact; NULLs ignored, NULL when all are NULL."""
    return cents_to_amount(F.try_sum(cents(amount)))


def line_total(unit_value, quantity) -> Column:
    """Unit value rounded to cents times quantity, exact, as a double; NULL if either is NULL."""
    return cents_to_amount(F.try_multiply(cents(unit_value), _col(quantity).cast("long")))
