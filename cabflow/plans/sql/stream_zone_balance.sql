-- Pickups and dropoffs per half hour and zone.
WITH events AS (
    SELECT pickup_window AS window_start, pu_location_id AS location_id, true AS is_pickup
    FROM {ride_facts}
    UNION ALL
    SELECT dropoff_window, do_location_id, false FROM {ride_facts}
)
SELECT window_start, window_start + INTERVAL 30 MINUTES AS window_end, location_id,
       count(*) FILTER (is_pickup) AS pickup_count,
       count(*) FILTER (NOT is_pickup) AS dropoff_count,
       dropoff_count - pickup_count AS net_inflow
FROM events
WHERE window_start IS NOT NULL AND location_id IS NOT NULL
GROUP BY window_start, location_id
