-- Dropoffs per zone in half hours that slide by 15 minutes.
SELECT to_timestamp((floor(epoch(dropoff) / 900) - steps_back) * 900) AS window_start,
       window_start + INTERVAL 30 MINUTES AS window_end,
       do_location_id, count(*) AS trip_dropoff_count
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM {ride_facts})
WHERE dropoff IS NOT NULL
GROUP BY ALL
