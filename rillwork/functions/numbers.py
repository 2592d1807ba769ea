"""Exact integer parsing and arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Matches an entire field of ASCII digits with an optional sign. Unlike `$`, `\z` rejects a trailing newline.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_strict_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse `text` as an integer, or return null if invalid or out of range. Unlike a cast, this rejects whitespace."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def widen_to_decimal(value: Column | str) -> Column:
    """Cast a 64-bit integer to decimal so that sums and differences stay exact beyond 64 bits."""
    return as_column(value).cast("decimal(19,0)")


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide, truncating toward zero. Unlike `/`, this is exact beyond 2^53."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def saturating_difference(left: Column, right: Column) -> Column:
    """Return `left - right`, clamped to the 64-bit range so that an outlier cannot fail a job with an overflow."""
    bound = F.when(left < right, F.lit(LONG_MIN)).when(left > right, F.lit(LONG_MAX))
    return F.coalesce(F.try_subtract(left, right), bound)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def greatest_non_null(*values: int | None) -> int | None:
    """Return the largest of the given Python integers, ignoring None as SQL ignores null."""
    return max((value for value in values if value is not None), default=None)
