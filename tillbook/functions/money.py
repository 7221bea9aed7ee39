"""Exact arithmetic on money: amounts are decimal(15,2) and every sum of them is decimal(38,2)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(15, 2)
TOTAL_TYPE = DecimalType(38, 2)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts; null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null total with 0.00."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def mean(amount: Column | str) -> Column:
    """Average the non-null amounts as a double; ``avg`` would round to six decimal places."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def line_value(price_col: str = "price") -> Column:
    """Return an order line's quantity times its unit price; null if either is null."""
    return col("quantity") * col(price_col)
