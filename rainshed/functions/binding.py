"""Bind an intermediate value for reuse within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it.

    Spark does not eliminate common subexpressions in filters or lambda functions, which is expensive when
    the value is a parsed document.
    """
    return transform(array(value), func)[0]
