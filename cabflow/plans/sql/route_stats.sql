-- Mean duration, mean total and ride count per route.
SELECT pu_location_id, do_location_id,
       avg(duration)::FLOAT AS avg_trip_duration_in_sec,
       avg(total_amount)::FLOAT AS avg_total_amount,
       count(*) AS trip_count
FROM {ride_facts}
GROUP BY ALL
