"""Exact decimal arithmetic for monetary amounts that arrive as floating-point numbers.

Amounts are summed in a wide decimal type and cast to ``MONEY`` only for reporting. A total that
overflows becomes null; large amounts are never silently dropped from the sum.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

_EXACT_DECIMAL = "decimal(22,2)"
# Sentinel for out-of-range amounts of either sign. Any sum that includes it overflows ``MONEY``.
_OVERFLOW_AMOUNT = Decimal(10**26)


def is_finite(column: Column | str) -> Column:
    """Check whether a number is neither infinite nor NaN; null for null input."""
    return F.abs(column) < float("inf")


def as_money(amount: Column) -> Column:
    """Cast an amount to a decimal for summing, rounding half up to cents; null if not finite."""
    return F.coalesce(
        amount.try_cast(_EXACT_DECIMAL), F.when(is_finite(amount), _OVERFLOW_AMOUNT)
    )


def money_subtotal(amount: Column | str) -> Column:
    """Sum decimal amounts for further aggregation, returning zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def money_total(amount: Column | str) -> Column:
    """Aggregate with ``money_subtotal`` and cast the result to ``MONEY`` for reporting."""
    return to_money(money_subtotal(amount))


def to_money(amount: Column) -> Column:
    """Cast an exact amount to ``MONEY``, returning null on overflow."""
    return amount.try_cast(MONEY)
