"""Numeric helpers: NaN handling, exact rounding and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to add up measures exactly before rounding.
EXACT_DECIMAL = "decimal(28,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is a missing value, not a number: turn it into null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def exact_decimal(c) -> Column:
    """The double as a decimal, so sums and means carry no float error."""
    return _col(c).cast(EXACT_DECIMAL)


def round_half_even(c, scale: int) -> Column:
    """Round a decimal (or double) half to even and return a double."""
    return F.bround(_col(c), scale).cast("double")


def round_half_up(c, scale: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(_col(c), scale).cast("double")


def safe_ratio(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_col(num), _col(den))
