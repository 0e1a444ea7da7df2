"""Array lookup helpers for extraction rules, such as selecting the last element that mentions a price."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit, transform, try_element_at

ColumnFunction = Callable[[Column], Column]


def element_from_end(items: Column, position: int = 1) -> Column:
    """Return the element at the 1-based `position` from the end, or null if the array is too short."""
    return try_element_at(items, lit(-position))


def find_first(items: Column, predicate: ColumnFunction) -> Column:
    """Return the first element matching `predicate`, or null if none matches."""
    return get(F.filter(items, predicate), 0)


def find_last(items: Column, predicate: ColumnFunction) -> Column:
    """Return the last element matching `predicate`, or null if none matches."""
    return element_from_end(F.filter(items, predicate))


def bind(value: Column, func: ColumnFunction) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark skips subexpression elimination in lambdas and branches."""
    return transform(array(value), func)[0]
