"""Daily pickup forecasts per zone.

A forecast is the product of average citywide demand for the weekday, the zone's share of demand,
and the zone's weekday factor. Exponential decay favours recent weeks and suppresses outlier dates
far in the past. Low-volume zones have too little data to estimate weekly seasonality, so their
pattern is shrunk toward the citywide one.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.operators.demand import daily_zone_trips
from ridemart.storage import materialize

_ZONE = "pickup_location_id"
_HALF_LIFE_DAYS = 42
_PRIOR_TRIPS = 200


def forecast_zone_demand(trips: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days from ``start`` for every zone with a trip before ``start``.

    Later trips are used only for ``actual_trips``. ``naive_trips`` is a seasonal naive baseline
    that repeats the last week of history.
    """
    daily_counts = materialize(daily_zone_trips(trips.filter(F.isnotnull(_ZONE))))
    age = F.datediff(F.lit(start), "trip_date")
    history = daily_counts.withColumns(
        {"weekday": F.weekday("trip_date"), "age": age}
    ).filter("age > 0")
    horizon = F.sequence(F.lit(start), F.date_add(F.lit(start), days - 1))
    forecast_dates = F.filter(horizon, lambda day: F.weekday(day) == F.col("weekday"))
    return (
        _weekday_profile(history)
        .withColumn("trip_date", F.explode(forecast_dates))
        .join(daily_counts, [_ZONE, "trip_date"], "left")
        .selectExpr(
            _ZONE,
            "trip_date",
            "coalesce(total_trips, 0) AS actual_trips",
            "naive_trips",
            "predicted_trips",
        )
    )


def _weekday_profile(history: DataFrame) -> DataFrame:
    """Compute ``predicted_trips`` and ``naive_trips`` for every zone and day of the week."""
    history = history.withColumn("weight", F.pow(0.5, F.col("age") / _HALF_LIFE_DAYS))
    city_demand = (
        history.groupBy("weekday", "age", "weight")
        .agg(F.sum("total_trips").alias("total_trips"))
        .groupBy("weekday")
        .agg(
            F.expr("sum(weight * total_trips) AS city_seen"),
            F.sum("weight").alias("dates"),
        )
        .withColumn("city_total", F.sum("city_seen").over(Window.partitionBy()))
    )
    weekday_padding = history.selectExpr(
        _ZONE, "explode(sequence(0, 6)) AS weekday", "0L AS total_trips", "0D AS weight"
    )
    zone_demand = (
        history.unionByName(weekday_padding, allowMissingColumns=True)
        .groupBy(_ZONE, "weekday")
        .agg(
            F.expr("sum(weight * total_trips) AS seen"),
            F.expr("sum(if(age <= 7, total_trips, 0)) AS naive_trips"),
        )
        .withColumn("zone_total", F.sum("seen").over(Window.partitionBy(_ZONE)))
    )
    expected = F.col("zone_total") * F.try_divide("city_seen", "city_total")
    weekday_factor = (F.col("seen") + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    predicted = F.coalesce(
        F.try_divide(expected * weekday_factor, F.col("dates")), F.lit(0.0)
    )
    return zone_demand.join(city_demand, "weekday", "left").withColumn(
        "predicted_trips", predicted
    )
