SELECT grouping(pickup_month, pickup_location_id, vendor_id, payment_type)::INT AS rolled_up,
       pickup_month, pickup_location_id, vendor_id, payment_type,
       count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare
FROM (SELECT *, make_date(trip_year, trip_month, 1) AS pickup_month FROM trips)
GROUP BY CUBE (pickup_month, pickup_location_id, vendor_id, payment_type)
HAVING count(*) > 0
