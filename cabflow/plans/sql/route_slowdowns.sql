-- Half hours whose mean duration is over 1.5 times the route's.
WITH timed AS (FROM {ride_facts} WHERE has_route AND is_plausible),
routes AS (
    SELECT pu_location_id, do_location_id, count(*) AS route_rides, sum(duration) AS route_seconds
    FROM timed
    GROUP BY ALL
)
SELECT dropoff_window AS window_start, pu_location_id, do_location_id,
       count(*) AS window_trip_count,
       avg(duration) AS window_avg_sec,
       route_seconds / route_rides AS route_avg_sec,
       window_avg_sec / route_avg_sec AS slowdown
FROM timed
JOIN routes USING (pu_location_id, do_location_id)
GROUP BY window_start, pu_location_id, do_location_id, route_rides, route_seconds
HAVING route_rides >= 20 AND count(*) >= 2
   AND 2 * sum(duration) * route_rides > 3 * route_seconds * count(*)
