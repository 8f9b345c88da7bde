-- Takings by day, vendor and payment type, with subtotals.
SELECT (3 - bit_count(grouping(dropoff_day, vendor_id, payment_type)))::INTEGER AS depth,
       dropoff_day AS local_day, vendor_id, payment_type,
       count(*) AS trip_count,
       sum(fare_amount) AS fare_sum,
       sum(tip_amount) AS tip_sum,
       sum(tolls_amount) AS tolls_sum,
       sum(total_amount) AS total_sum
FROM {ride_facts}
GROUP BY ROLLUP (dropoff_day, vendor_id, payment_type)
