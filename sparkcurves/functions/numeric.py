"""Column expressions for missing values, clamping, rounding and weighted means."""

import operator
import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkcurves.functions.columns import ColumnOrName, as_column

_MAX_FLOAT = sys.float_info.max


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is null, NaN or infinite, using a range predicate to allow pushdown."""
    return reduce(
        operator.and_, (as_column(v).between(-_MAX_FLOAT, _MAX_FLOAT) for v in values)
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= _MAX_FLOAT, as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, leaving infinite values unchanged."""
    return F.nanvl(value, F.lit(None))


def clamp(value: ColumnOrName, lower: ColumnOrName, upper: ColumnOrName) -> Column:
    """Clamp a value to a range. Null and NaN values return null, and null bounds are ignored."""
    return F.when(
        nan_to_null(value).isNotNull(), F.least(F.greatest(value, lower), upper)
    )


def round_significant(value: ColumnOrName, digits: int) -> Column:
    """Round to significant digits, so values differing by floating-point error compare equal."""
    return F.format_string(f"%.{digits - 1}e", value).try_cast("double")


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate: the mean of ``value``, weighted by ``weight``."""
    return F.expr(f"try_divide(sum({weight} * {value}), sum({weight}))")


def array_sum(values: str, size: int) -> Column:
    """Aggregate: the element-wise sum of arrays of length ``size``."""
    return F.array(*[F.expr(f"sum({values}[{index}])") for index in range(size)])


def monomial(**exponents: int) -> Column:
    """Return a product of integer powers of columns, e.g. ``n=1, x=2`` gives ``n * x * x``.

    Multiplication is much cheaper than ``pow``, and codegen reuses common subexpressions.
    """
    return F.expr(
        " * ".join(name for name, power in exponents.items() for _ in range(power))
    )
