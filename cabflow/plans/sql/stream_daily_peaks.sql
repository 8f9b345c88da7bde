-- Each zone's pickups per day, and its busiest half hour.
WITH counts AS (
    SELECT local_pickup::DATE AS local_day, pu_location_id, pickup_window, count(*) AS pickups
    FROM {ride_facts}
    WHERE pickup IS NOT NULL
    GROUP BY ALL
)
SELECT local_day, pu_location_id,
       sum(pickups)::BIGINT AS day_count,
       count(*) AS active_windows,
       max(pickups) AS peak_count,
       first(pickup_window ORDER BY pickups DESC, pickup_window) AS peak_window_start
FROM counts
GROUP BY ALL
