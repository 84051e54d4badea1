"""Temperature unit conversions as Column expressions.

Raw station readings store ``temp_f10``, ten times the Fahrenheit value as an
integer.  Curated tables hold Celsius.  Means over raw readings are taken on
the integers first and converted once: that is exact, independent of row
order, and equal to the mean of the converted readings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def f10_to_celsius(c: Column | str) -> Column:
    """(10 x degrees F) -> degrees C: (c / 10 - 32) * 5 / 9; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return (c / F.lit(10.0) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def celsius_to_fahrenheit(c: Column | str) -> Column:
    """degrees C -> degrees F: c * 9 / 5 + 32."""
    c = F.col(c) if isinstance(c, str) else c
    return c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def mean_celsius_from_sum(temp_sum: Column | str, readings: Column | str) -> Column:
    """Mean in degrees C from the integer sum of temp_f10 and the reading count."""
    temp_sum = F.col(temp_sum) if isinstance(temp_sum, str) else temp_sum
    readings = F.col(readings) if isinstance(readings, str) else readings
    return f10_to_celsius(F.try_divide(temp_sum.cast("double"), readings.cast("double")))
