"""Bivariate aggregates for return series that yield null on zero variance, where Spark's built-ins fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, sqrt, var_pop, when

from basisbook.functions.amounts import safe_divide

# Differences in returns below this tolerance are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-15


def regression_slope(y_col: str, x_col: str) -> Column:
    """Compute the least-squares slope of `y_col` on `x_col`, or null if `x_col` is constant."""
    slope = safe_divide(covar_pop(y_col, x_col), var_pop(x_col))
    return when(_has_variance(x_col), slope)


def correlation(x_col: str, y_col: str) -> Column:
    """Compute the Pearson correlation, or null if either column is constant."""
    coefficient = safe_divide(
        covar_pop(x_col, y_col), sqrt(var_pop(x_col) * var_pop(y_col))
    )
    return when(_has_variance(x_col) & _has_variance(y_col), coefficient)


def _has_variance(col_name: str) -> Column:
    return F.max(col_name) - F.min(col_name) > _ROUNDING_TOLERANCE * (
        1 + F.abs(F.max(col_name))
    )
