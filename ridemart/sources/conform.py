"""Conform raw rows to the warehouse's column names and types."""

from pyspark.sql import DataFrame

from ridemart.errors import MissingColumnsError
from ridemart.functions import clock
from ridemart.schema import SOURCE_COLUMNS, TRIP_COLUMNS, SourceColumn

_TIMESTAMP_COLUMNS = [
    column for column in SOURCE_COLUMNS if column.data_type == "timestamp_ntz"
]
_NUMERIC_COLUMNS = [
    column for column in SOURCE_COLUMNS if column not in _TIMESTAMP_COLUMNS
]

# Spark would also cast '2024' to a timestamp, so strings must start with a full year-first date.
_YEAR_FIRST_PATTERN = r"^\s*(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_TIMEZONE_SUFFIX_PATTERN = r":\d+(\.\d*)?\s*[-+A-Za-z]"


def conform(delivered: DataFrame, *keep: str) -> DataFrame:
    """Conform a batch or streaming DataFrame to the standard schema, preserving every row.

    Column matching is case-sensitive. Missing optional columns and values that cannot be cast
    become null. Extra columns are dropped unless listed in ``keep``. Timezone-aware timestamps and
    strings with an offset are converted to UTC, regardless of the session time zone.
    """
    dtypes = dict(delivered.dtypes)
    required = [
        *(column.source_name for column in SOURCE_COLUMNS if column.required),
        *keep,
    ]
    if missing := [name for name in required if name not in dtypes]:
        raise MissingColumnsError(
            f"trip source lacks required columns: {', '.join(missing)}"
        )

    def build_exprs(columns: list[SourceColumn]) -> list[str]:
        return [
            _build_select_expr(column, dtypes.get(column.source_name))
            for column in columns
        ]

    timestamp_exprs = build_exprs(_TIMESTAMP_COLUMNS)
    if any(dtypes[column.source_name] == "string" for column in _TIMESTAMP_COLUMNS):
        # Use a generator so each string is parsed once. Spark would inline a plain expression
        # into every filter that references it, parsing the same string a dozen times.
        timestamp_exprs = [f"inline(array(struct({', '.join(timestamp_exprs)})))"]
    has_times = " AND ".join(
        f"`{column.source_name}` IS NOT NULL" for column in _TIMESTAMP_COLUMNS
    )
    extra_cols = [f"`{name}`" for name in keep]
    typed_df = delivered.selectExpr(
        *extra_cols,
        *timestamp_exprs,
        *build_exprs(_NUMERIC_COLUMNS),
        f"{has_times} AS has_times",
    )
    duration = clock.trip_duration_minutes().alias("trip_duration_min")
    return typed_df.select(*extra_cols, *TRIP_COLUMNS, "has_times", duration)


def build_cast_sql(column: SourceColumn, source_type: str | None) -> str:
    """Build SQL that casts ``column`` from ``source_type``, yielding null instead of failing."""
    source_col = f"`{column.source_name}`"
    target_type = column.data_type
    cast_expr = f"try_cast({source_col} AS {target_type})"
    if source_type == target_type:
        return source_col
    if target_type == "timestamp_ntz" and source_type == "string":
        utc_expr = clock.to_utc_ntz_sql(f"try_cast({source_col} AS timestamp_ltz)")
        parse_expr = f"if({source_col} RLIKE r'{_TIMEZONE_SUFFIX_PATTERN}', {utc_expr}, {cast_expr})"
        return f"if({source_col} RLIKE r'{_YEAR_FIRST_PATTERN}', {parse_expr}, NULL)"
    if target_type == "timestamp_ntz" and source_type == "timestamp":
        return clock.to_utc_ntz_sql(source_col)
    if source_type is None or (
        target_type == "timestamp_ntz" and source_type != "date"
    ):
        return f"CAST(NULL AS {target_type})"
    if target_type == "bigint" and source_type in ("float", "double"):
        # The cast alone would clamp the out-of-range value 2**63 to the maximum bigint.
        return f"if({source_col} < pow(2, 63), {cast_expr}, NULL)"
    return cast_expr


def _build_select_expr(column: SourceColumn, source_type: str | None) -> str:
    """Build the select expression for ``column``, adding an alias only when needed.

    Redundant aliases prevent shuffle reuse across the branches of a union.
    """
    expr = build_cast_sql(column, source_type)
    return expr if expr == f"`{column.name}`" else f"{expr} AS {column.name}"
