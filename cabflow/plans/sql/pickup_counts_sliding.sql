-- Pickups per zone in half hours that slide by 15 minutes.
SELECT to_timestamp((floor(epoch(pickup) / 900) - steps_back) * 900) AS window_start,
       window_start + INTERVAL 30 MINUTES AS window_end,
       pu_location_id, count(*) AS trip_pickup_count
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM {ride_facts})
WHERE pickup IS NOT NULL
GROUP BY ALL
