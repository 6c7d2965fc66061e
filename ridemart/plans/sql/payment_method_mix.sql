SELECT payment_label, sum(total_trips)::BIGINT AS total_trips,
       sum(total_trips) / (SELECT count(*) FROM trips) AS trip_share,
       sum(total_revenue) AS total_revenue
FROM payments
GROUP BY payment_label
