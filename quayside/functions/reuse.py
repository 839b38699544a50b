"""Helpers that avoid re-evaluating expensive expressions.

Spark inlines an expression into every pushed-down filter, including the null checks it infers for
join keys, and evaluates each copy separately.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown on it. Use at most one per ``select``."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]
