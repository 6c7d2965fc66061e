"""Column profiling and schema drift detection for source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.schema import SOURCE_COLUMNS
from ridemart.sources.conform import build_cast_sql

_FLOATING_TYPES = ("float", "double")
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal", *_FLOATING_TYPES)


def profile_columns(raw_df: DataFrame, by: str) -> DataFrame:
    """Compute row, null and NaN counts and finite min/max per column and ``by``, in one scan."""
    profiles = [
        _profile_column(name, data_type)
        for name, data_type in raw_df.dtypes
        if name != by
    ]
    return (
        raw_df.groupBy(by)
        .agg(F.array(*profiles).alias("profiles"))
        .select(by, F.inline("profiles"))
    )


def detect_schema_drift(raw_df: DataFrame) -> DataFrame:
    """Report each expected or actual column's status and how many values a load would lose."""
    actual_types = dict(raw_df.dtypes)
    expected = {column.source_name: column for column in SOURCE_COLUMNS}
    findings = []
    for name in expected | actual_types:
        non_null_sql = f"count({_quote_identifier(name)})"
        if name not in actual_types:
            status = "missing"
            non_null_sql = "0L"
            lost_sql = "0L"
        elif name not in expected:
            status, lost_sql = "extra", non_null_sql
        elif actual_types[name] == expected[name].data_type:
            status, lost_sql = "ok", "0L"
        else:
            status = "retyped"
            lost_sql = f"{non_null_sql} - count({build_cast_sql(expected[name], actual_types[name])})"
        metadata = {
            "column_name": name,
            "status": status,
            "found_type": actual_types.get(name),
        }
        findings.append(
            _metrics_struct(metadata, filled_values=non_null_sql, lost_values=lost_sql)
        )
    return raw_df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def _profile_column(name: str, data_type: str) -> Column:
    quoted_name = _quote_identifier(name)
    finite_sql = (
        f"if(abs(double({quoted_name})) < double('inf'), double({quoted_name}), NULL)"
    )
    is_numeric = data_type.partition("(")[0] in _NUMERIC_TYPES
    return _metrics_struct(
        {"column_name": name, "data_type": data_type},
        row_count="count(*)",
        null_count=f"count(*) - count({quoted_name})",
        nan_count=(
            f"count_if(isnan({quoted_name}))" if data_type in _FLOATING_TYPES else "0L"
        ),
        min_value=f"min({finite_sql})" if is_numeric else "double(NULL)",
        max_value=f"max({finite_sql})" if is_numeric else "double(NULL)",
    )


def _metrics_struct(metadata: dict[str, str | None], **metrics: str) -> Column:
    """Build a struct of schema metadata as string literals, followed by SQL aggregates."""
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in metadata.items()),
        *(F.expr(f"{metric_sql} AS {name}") for name, metric_sql in metrics.items()),
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
