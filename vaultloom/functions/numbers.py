"""Ratios of counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as ``decimal(38,18)``, rounded half up, or null if the denominator is 0.

    Spark's decimal division rounds to its own result scale, and rounding again can produce the wrong last
    digit. To avoid double rounding, the fraction is computed with exact integer division in units of 10^-18.
    """
    divisor = F.nullif(denominator, F.lit(0)).cast("decimal(19,0)")
    integer_part = F.call_function("div", numerator, divisor).cast("decimal(19,0)")
    scaled_fraction = F.call_function(
        "div", (numerator % divisor) * (2 * 10**18) + divisor, divisor * 2
    )
    fraction = (scaled_fraction.cast("decimal(19,0)") * F.lit(Decimal("1E-18"))).cast(
        "decimal(19,18)"
    )
    return (integer_part + fraction).cast("decimal(38,18)")
