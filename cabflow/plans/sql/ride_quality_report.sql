-- Faulty rides per day of arrival and vendor.
WITH checked AS (
    SELECT *,
           list_sum([vendor_id IS NULL, tpep_pickup_datetime IS NULL,
                     tpep_dropoff_datetime IS NULL, passenger_count IS NULL,
                     trip_distance IS NULL, rate_code_id IS NULL, store_and_fwd_flag IS NULL,
                     pu_location_id IS NULL, do_location_id IS NULL, payment_type IS NULL,
                     fare_amount IS NULL, extra IS NULL, mta_tax IS NULL, tip_amount IS NULL,
                     tolls_amount IS NULL, improvement_surcharge IS NULL, total_amount IS NULL,
                     congestion_surcharge IS NULL]) AS nulls,
           total_amount::DOUBLE - fare_amount - extra - mta_tax - tip_amount - tolls_amount
               - improvement_surcharge - congestion_surcharge AS discrepancy
    FROM {ride_facts}
)
SELECT received_day, vendor_id,
       count(*) AS ride_count,
       count(*) FILTER (nulls = 18) AS undecoded,
       count(*) FILTER (nulls BETWEEN 1 AND 17) AS incomplete,
       count(*) FILTER (NOT is_plausible) AS bad_duration,
       count(*) FILTER (dropoff > received_at) AS future_dropoff,
       count(*) FILTER (pu_location_id NOT IN (SELECT location_id FROM taxi_zones)
                        OR do_location_id NOT IN (SELECT location_id FROM taxi_zones)
                       ) AS unlisted_zone,
       count(*) FILTER (store_and_fwd_flag NOT IN ('Y', 'N')) AS bad_flag,
       count(*) FILTER (total_amount < 0) AS negative_total,
       count(*) FILTER (isfinite(discrepancy) AND abs(discrepancy) > 0.005) AS total_mismatch
FROM checked
GROUP BY ALL
