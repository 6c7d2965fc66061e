"""Join helpers shared across operators.

This package never broadcasts without a size check. Spark broadcasts a side whose on-disk or
post-shuffle size is below ``spark.sql.autoBroadcastJoinThreshold``, and explicit hints are used
only when the row count passes :func:`can_broadcast`. All other joins are shuffle joins, with skewed
partitions split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins.

    Each key column appears once in the result. This is still an equi-join, so Spark chooses the
    join strategy by size.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def can_broadcast(rows: DataFrame, at_most: int) -> bool:
    """Return whether a numeric-only DataFrame of up to ``at_most`` rows is safe to broadcast."""
    return at_most * 8 * (len(rows.columns) + 1) <= BROADCAST_BYTES


def with_zone_column(
    rows: DataFrame, zones: DataFrame, zone_id: str, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` by evaluating ``value`` on the zone lookup; unmatched zones get null."""
    lookup = zones.select(F.col("location_id").alias(zone_id), value.alias(name))
    return rows.join(lookup, zone_id, "left")
