"""Let-bindings for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it on each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
