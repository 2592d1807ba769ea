"""Mergeable aggregates that support partial aggregation."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillwork.functions.numbers import integer_divide, widen_to_decimal

EXACT_SUM_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class Aggregate:
    """A three-phase aggregate. Each phase maps column names to expressions.

    `summarise` aggregates rows into a partial result. `merge` combines partial results into one with
    the same columns. `finish` derives additional columns from the fully merged result.
    """

    summarise: Mapping[str, Column] = field(default_factory=dict)
    merge: Mapping[str, Column] = field(default_factory=dict)
    finish: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if set(self.summarise) != set(self.merge):
            raise ValueError("summarise and merge must produce the same columns")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def integer_average(
    value_col: str, *, count: str, total: str, average: str
) -> Aggregate:
    """Compute the count, exact sum and truncated average of `value_col` under the given names. The sum cannot overflow."""
    return Aggregate(
        summarise={count: F.count("*"), total: F.sum(widen_to_decimal(value_col))},
        merge={count: F.sum(count), total: F.sum(total)},
        finish={average: integer_divide(total, count)},
    )


def integer_moments(value_col: str, *, count: str, mean: str, stddev: str) -> Aggregate:
    """Compute the count, mean and population standard deviation of a 64-bit column, rounding only in the final step.

    Doubles would lose the variance of large, nearly equal values, and their squares overflow any decimal
    type. Each value is therefore split into two base-2^32 digits, whose sums and products accumulate exactly.
    """
    base = 2**32
    high = widen_to_decimal(F.shiftright(value_col, 32))
    low = widen_to_decimal(F.col(value_col).bitwiseAND(base - 1))
    terms = {"h": high, "l": low, "hh": high * high, "hl": high * low, "ll": low * low}
    sum_cols = {term: f"_{value_col}_{term}" for term in terms}

    def scaled_covariance(x: str, y: str) -> Column:
        return F.col(count) * F.col(sum_cols[x + y]) - F.col(sum_cols[x]) * F.col(
            sum_cols[y]
        )

    def compute_carry(digit: Column) -> Column:
        return ((digit - F.pmod(digit, F.lit(base))) / base).cast(EXACT_SUM_TYPE)

    # Digits of count^2 * variance. Carrying makes them all non-negative, which avoids cancellation in doubles.
    low_term = scaled_covariance("l", "l")
    mid_term = 2 * scaled_covariance("h", "l") + compute_carry(low_term)
    digits = [
        F.pmod(low_term, F.lit(base)),
        F.pmod(mid_term, F.lit(base)),
        scaled_covariance("h", "h") + compute_carry(mid_term),
    ]
    scaled_variance = sum(
        digit.cast("double") * float(base**exponent)
        for exponent, digit in enumerate(digits)
    )
    total = F.col(sum_cols["h"]) * base + F.col(sum_cols["l"])
    return Aggregate(
        summarise={
            count: F.count("*"),
            **{sum_cols[term]: F.sum(product) for term, product in terms.items()},
        },
        merge={name: F.sum(name) for name in (count, *sum_cols.values())},
        finish={
            mean: total.cast("double") / F.col(count),
            stddev: F.sqrt(scaled_variance) / F.col(count),
        },
    )
