WITH gaps AS (
    SELECT file_month, VendorID AS vendor_id,
           list_sum([0, fare_amount, extra, tax_amount, tip_amount, tolls_amount,
                     improvement_surcharge, congestion_surcharge, airport_fee]) AS charges,
           round(total_amount - charges, 2) AS difference,
           if(isfinite(difference), difference, NULL) AS gap
    FROM raw_trips
)
SELECT file_month, vendor_id,
       count(*) FILTER (gap IS NULL) AS rows_unchecked,
       count(*) FILTER (gap = 0) AS rows_balanced,
       count(*) FILTER (gap > 0) AS rows_over,
       count(*) FILTER (gap < 0) AS rows_under,
       coalesce(sum(abs(gap)), 0) AS absolute_gap
FROM gaps
GROUP BY ALL
