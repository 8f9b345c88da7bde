-- Each ride's duration and verdict.
SELECT record_id, duration AS trip_duration_in_sec,
       CASE WHEN vendor_id IS NULL OR duration IS NULL OR NOT has_route
                 OR NOT coalesce(isfinite(total_amount), false) THEN 'incomplete'
            WHEN row_number() OVER equal_rides > 1 THEN 'copy'
            WHEN total_amount < 0 THEN 'reversal'
            WHEN min(total_amount) OVER same_charge < 0 THEN 'reversed'
            WHEN NOT is_plausible OR dropoff > received_at THEN 'impossible'
            ELSE 'kept' END AS verdict
FROM {ride_facts}
WINDOW same_charge AS (
    PARTITION BY vendor_id, pickup, dropoff, pu_location_id, do_location_id, abs(total_amount)
),
equal_rides AS (
    PARTITION BY
       vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge
    ORDER BY received_at, record_id
)
