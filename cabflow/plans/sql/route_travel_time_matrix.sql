-- Exact duration percentiles per route, kind of day and hour.
SELECT pu_location_id, do_location_id,
       isodow(local_pickup) >= 6 AS is_weekend,
       hour(local_pickup)::INTEGER AS pickup_hour,
       count(*) AS trip_count,
       avg(duration) AS avg_sec,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_sec,
       list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_sec
FROM {ride_facts}
WHERE has_route AND is_plausible
GROUP BY ALL
