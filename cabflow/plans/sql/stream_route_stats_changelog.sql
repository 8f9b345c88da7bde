-- Each route's running statistics on every day on which it had a ride.
SELECT DISTINCT received_day AS batch_day, pu_location_id, do_location_id,
       (avg(duration) OVER so_far)::FLOAT AS avg_trip_duration_in_sec,
       (avg(total_amount) OVER so_far)::FLOAT AS avg_total_amount,
       count(*) OVER so_far AS trip_count
FROM {ride_facts}
WINDOW so_far AS (PARTITION BY pu_location_id, do_location_id ORDER BY received_day)
