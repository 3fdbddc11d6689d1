"""Binary search within a row, as Spark SQL expressions. Spark's built-in array and map lookups use a linear scan."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    return _binary_search_max(
        F.length(left), lambda length: F.left(left, length) == F.left(right, length)
    )


def find_first_in_sorted(entries: Column, field: str, value: Column) -> Column:
    """Return the first struct whose ``field`` equals ``value``, or null. The array must be sorted by ``field``."""
    lower_bound = _binary_search_max(
        F.array_size(entries), lambda count: F.get(entries, count - 1)[field] < value
    )
    return F.get(
        F.filter(
            F.array(F.get(entries, lower_bound)), lambda entry: entry[field] == value
        ),
        0,
    )


def _binary_search_max(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the largest count up to ``limit`` that satisfies ``predicate``, or 0 if there is none.

    The predicate must be monotonic: if it is true for a count, it must be true for all smaller counts.
    """

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + F.pow(2, bit).cast("int")
        return (
            F.when(candidate > limit, acc)
            .when(predicate(candidate), candidate)
            .otherwise(acc)
        )

    return F.aggregate(
        F.sequence(F.length(F.bin(limit)) - 1, F.lit(0)), F.lit(0), try_set_bit
    )
