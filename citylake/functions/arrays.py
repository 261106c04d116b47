"""Helpers for expressions with lambdas."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even if a lambda mentions it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
