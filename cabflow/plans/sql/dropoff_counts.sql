-- Dropoffs per zone and half hour.
SELECT dropoff_window AS window_start, window_start + INTERVAL 30 MINUTES AS window_end,
       do_location_id, count(*) AS trip_dropoff_count
FROM {ride_facts}
WHERE dropoff IS NOT NULL
GROUP BY ALL
