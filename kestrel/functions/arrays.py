"""Array and map Column functions, evaluated inside the JVM with higher-order
functions rather than Python lambdas over rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_first(a: Column | str) -> Column:
    """First element, NULL for an empty array."""
    return F.try_element_at(_col(a), F.lit(1))


def array_last(a: Column | str) -> Column:
    """Last element, NULL for an empty array."""
    return F.try_element_at(_col(a), F.lit(-1))


def array_length(a: Column | str) -> Column:
    return F.size(_col(a)).cast("int")


def array_unique(a: Column | str) -> Column:
    """Distinct elements in ascending order."""
    return F.array_sort(F.array_distinct(_col(a)))


def array_bounds(a: Column | str) -> Column:
    """(min, max) of the elements; both NULL for an empty array."""
    a = _col(a)
    return F.struct(F.array_min(a).alias("min"), F.array_max(a).alias("max"))


def array_bounds_map(a: Column | str) -> Column:
    """Map {'min': .., 'max': ..}; NULL for an empty array."""
    a = _col(a)
    return F.when(F.size(a) > 0, F.create_map(F.lit("min"), F.array_min(a),
                                               F.lit("max"), F.array_max(a)))


def every_second(a: Column | str, offset: int = 0) -> Column:
    """Elements at 0-based positions offset, offset + 2, ... in order."""
    return F.filter(_col(a), lambda x, i: (i >= offset) & ((i - offset) % 2 == 0))


def every_second_above(a: Column | str, bound: int = 5, offset: int = 0) -> Column:
    """``every_second`` keeping only elements strictly above ``bound``."""
    return F.filter(every_second(a, offset), lambda x: x > bound)


def array_squares(a: Column | str) -> Column:
    return F.transform(_col(a), lambda x: x * x)


def lookup_or_default(m: Column | str, key: str, default) -> Column:
    """Map value for ``key``, or ``default`` when the key is absent."""
    return F.coalesce(F.try_element_at(_col(m), F.lit(key)), F.lit(default))


def rational_value(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
