"""Rounding and exact sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(number: Column) -> Column:
    """Round a double to the nearest integer, with ties rounded away from zero.

    Equivalent to Spark's ``round``, which is several times slower because it converts every value to a decimal.
    """
    half_even = F.rint(number)
    return F.when(
        F.abs(number - half_even) == 0.5, number + F.signum(number) * 0.5
    ).otherwise(half_even)


def money_sum(amount_col: str) -> Column:
    """Sum amounts below one million exactly, as ``decimal(18,2)``, the widest decimal that Spark sums as a long."""
    return F.sum(F.col(amount_col).cast("decimal(8,2)"))
