"""Parse, scale and format numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, when

_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_SIGNIFICANT_DECIMALS = 9


def finite_number(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent; ``12,5``, ``NaN`` and ``1e999`` return null."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def whole_number(number: Column) -> Column:
    """Truncate a double toward zero, returning null on 64-bit overflow."""
    return when((number >= -(2.0**63)) & (number < 2.0**63), number.cast("bigint"))


def round_float_noise(number: Column) -> Column:
    """Round off the floating-point error that depends on the order in which partial sums are merged.

    This makes results deterministic for totals that lie exactly on a threshold or a rounding tie.
    """
    return F.round(number, _SIGNIFICANT_DECIMALS)


def in_millions(euros: Column, decimals: int = 2) -> Column:
    """Convert an amount to millions, rounding half away from zero."""
    return F.round(round_float_noise(euros / 1e6), decimals)


def in_thousands(euros: Column) -> Column:
    """Convert an amount to whole thousands, rounding half away from zero."""
    return F.round(round_float_noise(euros / 1e3), 0)


def euro_text(euros: Column) -> Column:
    """Format an amount as ``€1,250,000``, rounding half to even."""
    return concat(lit("€"), format_number(euros, 0))


def clamp(number: Column, low: float, high: float = float("inf")) -> Column:
    """Clamp a number to the range ``[low, high]``, preserving nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)
