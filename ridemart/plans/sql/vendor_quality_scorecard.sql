SELECT file_month, vendor_id, count(*) AS row_count, count(reason) AS rejected,
       count(reason) / count(*) AS reject_share,
       count(*) FILTER (reason IS NULL AND total_amount < 0) AS negative_totals,
       count(*) FILTER (reason IS NULL AND coalesce(passenger_count, 0) < 1) AS no_passengers,
       count(*) FILTER (reason IS NULL AND coalesce(payment_type, 0) NOT BETWEEN 1 AND 6)
           AS unmapped_payments,
       count(*) FILTER (reason IS NULL
                        AND (origin.location_id IS NULL OR target.location_id IS NULL))
           AS unlisted_zones
FROM records
LEFT JOIN taxi_zones AS origin ON origin.location_id = pickup_location_id
LEFT JOIN taxi_zones AS target ON target.location_id = dropoff_location_id
WHERE source = 'raw_trips'
GROUP BY ALL
