WITH texts AS (
    FROM period_texts UNPIVOT INCLUDE NULLS (
        shown FOR figure IN (total_trips, total_revenue, avg_fare, avg_duration_min))
)
SELECT 'cards' AS section, replace(figure, '_min', '') AS label, NULL::DOUBLE AS amount,
       coalesce(shown, 'N/A') AS shown
FROM texts WHERE trip_year IS NULL
UNION ALL
SELECT 'hours', strftime(pickup_datetime, '%-I %p'), count(*), NULL FROM trips GROUP BY 2
UNION ALL
SELECT 'days', make_date(trip_year, trip_month, trip_day)::VARCHAR, total_revenue, NULL
FROM daily_revenue WHERE scope = 'monthly'
UNION ALL
SELECT 'zones', 'Zone ' || pickup_location_id, total_trips, NULL
FROM ranked_zones WHERE zone_rank <= 20
UNION ALL
SELECT 'payment_share', payment_label, sum(total_trips) / (SELECT count(*) FROM trips), NULL
FROM payments GROUP BY payment_label
UNION ALL
SELECT 'payment_revenue', payment_label, sum(total_revenue), NULL
FROM payments GROUP BY payment_label
UNION ALL
SELECT 'months', format('{}-{:02d} {}', trip_year, trip_month, figure), NULL, shown
FROM texts WHERE trip_year IS NOT NULL
