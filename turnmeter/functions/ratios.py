"""Safe division (null for a zero divisor) and exact half-up rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def rounded_ratio(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide two integer columns and round half up. Return a double, or a bigint if ``decimals`` is 0."""
    ratio = F.round(
        F.try_divide(
            dividend.cast(_INTEGER_DECIMAL_TYPE), divisor.cast(_INTEGER_DECIMAL_TYPE)
        ),
        decimals,
    )
    return ratio.cast("double" if decimals else "bigint")


def rounded_usd(amount: Column) -> Column:
    """Round a USD amount half up to 4 decimal places.

    Rounding to 9 places first removes accumulated floating-point error, so ties round the same
    way regardless of summation order.
    """
    return F.round(F.round(amount, 9), 4)
