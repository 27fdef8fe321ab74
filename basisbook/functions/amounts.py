"""Arithmetic on quantities and dollar amounts.

Amounts are DECIMAL(38,18). At that precision Spark reduces the scale to 17 for addition and 6 for
multiplication, which can leave a residual balance in a closed position or value a small holding at
zero. These helpers keep sums and comparisons exact, and compute products and ratios as doubles.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log10,
    pmod,
    rint,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from basisbook.functions import ColumnOrName, as_column

AMOUNT_TYPE = DecimalType(38, 18)

_SCALE_FACTOR = 10**AMOUNT_TYPE.scale
_INTEGER_DECIMAL_TYPE = DecimalType(38, 0)
# Doubles that differ by more than this relative tolerance compare the same as their exact values.
_DOUBLE_TOLERANCE = 1e-12


def amount_lit(value: int | Decimal) -> Column:
    """Create a literal column of `AMOUNT_TYPE`."""
    return lit(value).cast(AMOUNT_TYPE)


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum the values in a group, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two amounts, preserving all 18 decimal places for operands below 10^19."""
    left, right = as_column(left), as_column(right)
    return coalesce(
        _reduce_precision(left, 1) + _reduce_precision(right, 1),
        (left + right).cast(AMOUNT_TYPE),
    )


def subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract `right` from `left` with the same precision guarantee as `add`."""
    left, right = as_column(left), as_column(right)
    return coalesce(
        _reduce_precision(left, 1) - _reduce_precision(right, 1),
        (left - right).cast(AMOUNT_TYPE),
    )


def negate(value: ColumnOrName) -> Column:
    """Negate an amount, working around Spark's unary minus keeping only 34 digits."""
    return coalesce(0 - _reduce_precision(as_column(value), 1), -as_column(value))


def multiply_by_int(value: ColumnOrName, factor: int) -> Column:
    """Multiply an amount by a small integer, preserving all 18 decimal places where they fit."""
    value = as_column(value)
    factor_digits = len(str(factor))
    multiplier = lit(factor).cast(DecimalType(factor_digits, 0))
    return coalesce(
        _reduce_precision(value, factor_digits + 1) * multiplier,
        (value * multiplier).cast(AMOUNT_TYPE),
    )


def to_double(value: ColumnOrName) -> Column:
    """Cast a value to the nearest double."""
    return as_column(value).cast("double")


def multiply_as_double(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply as doubles so that very small products keep their significant digits."""
    return to_double(left) * to_double(right)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(to_double(numerator), to_double(denominator))


def round_significant(value: Column, digits: int = 13) -> Column:
    """Round a positive double to `digits` significant digits so mathematically equal products tie."""
    scale = F.pow(lit(10.0), digits - 1 - floor(log10(value)))
    return rint(value * scale) / scale


def compare_product(
    left: ColumnOrName, right: ColumnOrName, target: ColumnOrName
) -> Column:
    """Return the exact sign (-1, 0 or 1) of `left * right - target` for non-negative factors.

    Compares as doubles and falls back to integer arithmetic for near ties, because the exact
    product can need twice the maximum precision of a Spark decimal.
    """
    left = as_column(left)
    right = as_column(right)
    target = as_column(target)
    approx_diff = multiply_as_double(left, right) - to_double(target)
    exceeds_tolerance = (
        F.abs(approx_diff) > F.abs(to_double(target)) * _DOUBLE_TOLERANCE
    )
    return signum(
        when(exceeds_tolerance, approx_diff).otherwise(
            _exact_product_difference(left, right, target)
        )
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the final step of a report."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: to_double(name) for name in decimal_cols})


def _reduce_precision(value: Column, digits: int) -> Column:
    return value.try_cast(
        DecimalType(AMOUNT_TYPE.precision - digits, AMOUNT_TYPE.scale)
    )


def _split_integer_and_fraction(value: Column) -> tuple[Column, Column]:
    """Split an amount into integer and fractional parts, with the fraction in units of 10^-18."""
    fraction = pmod(value, lit(1)).cast(
        DecimalType(AMOUNT_TYPE.scale, AMOUNT_TYPE.scale)
    )
    return floor(value), (fraction * _SCALE_FACTOR).cast(_INTEGER_DECIMAL_TYPE)


def _exact_product_difference(left: Column, right: Column, target: Column) -> Column:
    """Return a value with the same sign as `left * right - target`, using long multiplication."""
    left_int, left_frac = _split_integer_and_fraction(left)
    right_int, right_frac = _split_integer_and_fraction(right)
    target_int, target_frac = _split_integer_and_fraction(target)
    scaled_diff = (
        (left_int * right_int - target_int) * _SCALE_FACTOR
        + left_int * right_frac
        + left_frac * right_int
        - target_frac
    )
    # The product of the fractions is below 1, so it cannot flip the sign of a difference of 1 or more.
    clamped = least(greatest(scaled_diff, lit(-_SCALE_FACTOR)), lit(_SCALE_FACTOR))
    return when(
        target.isNotNull(), to_double(clamped * _SCALE_FACTOR + left_frac * right_frac)
    )
