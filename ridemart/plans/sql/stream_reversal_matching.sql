SELECT DISTINCT charge.vendor_id, charge.pickup_datetime, charge.dropoff_datetime,
       charge.pickup_location_id, charge.dropoff_location_id, charge.trip_distance,
       charge.fare_amount, charge.total_amount,
       charge.received_at AS charged_at, reversal.received_at AS reversed_at
FROM (FROM records WHERE source = 'trip_feed' AND reason IS NULL) AS charge
JOIN (FROM records WHERE source = 'trip_feed' AND fare_amount < 0) AS reversal
    USING (pickup_datetime, dropoff_datetime, trip_distance)
WHERE charge.vendor_id IS NOT DISTINCT FROM reversal.vendor_id
  AND charge.pickup_location_id IS NOT DISTINCT FROM reversal.pickup_location_id
  AND charge.dropoff_location_id IS NOT DISTINCT FROM reversal.dropoff_location_id
  AND charge.fare_amount = -reversal.fare_amount
  AND charge.total_amount = -reversal.total_amount
  AND abs(date_diff('microsecond', charge.received_at, reversal.received_at)) <= 72 * 3600e6
