-- Pickups per zone and half hour.
SELECT pickup_window AS window_start, window_start + INTERVAL 30 MINUTES AS window_end,
       pu_location_id, count(*) AS trip_pickup_count
FROM {ride_facts}
WHERE pickup IS NOT NULL
GROUP BY ALL
