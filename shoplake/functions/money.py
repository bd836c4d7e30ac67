"""Exact money arithmetic.

Sums of doubles depend on the order rows arrive in, so two runs (or two
engines) can disagree in the last bits. Money is therefore summed as a
decimal, which is exact and order-free, and only the final value is turned
back into a double. Prices that the decimal type would change are summed as
doubles beside it, so that every price counts. Means divide that sum by the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices are stored with at most a few decimals; six keep every stored digit
# and leave 18 integer digits of head room for sums over huge tables.
PRICE_DECIMAL = "decimal(24,6)"


def _column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _fits(price: Column) -> Column:
    """Whether the decimal type holds the price without changing it."""
    small = ~F.isnan(price) & (F.abs(price) < F.lit(1e17))
    return small & (F.when(small, price.cast(PRICE_DECIMAL)).cast("double") == price)


def exact_part(price: str | Column, quantity: str | Column | None = None) -> Column:
    """price (times quantity) as an exact decimal, null where the decimal type can't hold the price."""
    price = _column(price)
    money = F.when(_fits(price), price.cast(PRICE_DECIMAL))
    return money if quantity is None else money * _column(quantity).cast("decimal(10,0)")


def other_part(price: str | Column, quantity: str | Column | None = None) -> Column:
    """price (times quantity) as a double where ``exact_part`` has none: huge, tiny and non-finite prices."""
    price = _column(price)
    return F.when(~_fits(price), price if quantity is None else price * _column(quantity))


def total(exact: Column, other: Column) -> Column:
    """The sums of both parts as one double, null when there are no values at all."""
    return F.coalesce(exact.cast("double") + other, exact.cast("double"), other)


def money_sum(price: str | Column, quantity: str | Column | None = None) -> Column:
    """Sum of price (times quantity) over all rows where neither is null."""
    return total(F.sum(exact_part(price, quantity)), F.sum(other_part(price, quantity)))


def money_mean(price: str | Column) -> Column:
    """Unweighted mean of the non-null prices, null when there are none."""
    return F.try_divide(money_sum(price), F.count(_column(price)).cast("double"))
