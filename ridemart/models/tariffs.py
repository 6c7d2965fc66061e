"""Estimation of each tariff's pricing from observed fares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.operators.kpis import trip_count

# Distance and duration are treated as collinear if 1 - correlation**2 is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12
_ZERO_TOLERANCE = 1e-4


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit a least squares regression of fare on distance and duration for each rate code.

    A single aggregation computes means and covariances for all tariffs, then the 2x2 normal
    equations are solved in closed form. Estimates are null if the solution is not unique.
    """
    columns = {"x": "trip_distance", "t": "trip_duration_min", "f": "fare_amount"}
    covariance_pairs = ("xx", "xt", "tt", "xf", "tf", "ff")
    has_variance = [F.min(columns[name]) < F.max(columns[name]) for name in "xt"]
    moments = trips.groupBy("rate_code_id").agg(
        trip_count(),
        (has_variance[0] & has_variance[1]).alias("both_vary"),
        *(F.avg(column).alias(f"mean_{name}") for name, column in columns.items()),
        *(
            F.covar_pop(columns[a], columns[b]).alias(a + b)
            for a, b in covariance_pairs
        ),
    )

    xx, xt, tt, xf, tf, ff = map(F.col, covariance_pairs)
    determinant = xx * tt - xt * xt
    determinant = F.when(
        F.col("both_vary") & (determinant > _COLLINEARITY_TOLERANCE * xx * tt),
        determinant,
    )
    per_mile = (xf * tt - tf * xt) / determinant
    per_minute = (tf * xx - xf * xt) / determinant
    estimates = {
        "base_fare": F.col("mean_f")
        - per_mile * F.col("mean_x")
        - per_minute * F.col("mean_t"),
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": F.sqrt(F.abs(ff - per_mile * xf - per_minute * tf)),
    }
    return moments.filter(F.col("total_trips") >= min_trips).select(
        "rate_code_id",
        "total_trips",
        *(_zero_if_negligible(value).alias(name) for name, value in estimates.items()),
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
