"""Named end-to-end queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that write tables use their own scratch warehouse and return the data read back from it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridemart.plans import (
    analytics,
    learning,
    loading,
    quality,
    reporting,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    return {
        name: member
        for module in (
            loading,
            upkeep,
            reporting,
            quality,
            analytics,
            streams,
            learning,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
