"""Building blocks for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark does not apply subexpression elimination inside lambdas, so an array that a lambda indexes
    into would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
