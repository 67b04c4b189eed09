"""Helpers for array column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, transform


def int_array(values: Iterable[int]) -> Column:
    """Build an integer array literal in a single call, regardless of its length."""
    return expr(f"array({', '.join(map(str, values))})")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per reference or per array element."""
    return transform(array(value), func)[0]
