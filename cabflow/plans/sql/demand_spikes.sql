-- Half hours with three times the pickups of the same time in the week before.
WITH counts AS (
    SELECT pickup_window AS window_start, pu_location_id, count(*) AS pickup_count
    FROM {ride_facts}
    WHERE pickup IS NOT NULL AND pu_location_id IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT window_start + to_hours(24 * unnest(range(1, 8))) AS window_start,
           pu_location_id, pickup_count AS pickups
    FROM counts
)
SELECT window_start, pu_location_id, pickup_count,
       coalesce(sum(pickups), 0)::BIGINT AS prior_week_count,
       7 * pickup_count / nullif(prior_week_count, 0) AS lift
FROM counts
LEFT JOIN earlier USING (window_start, pu_location_id)
WHERE window_start BETWEEN (SELECT min(received_at) FROM rides) + INTERVAL 168 HOURS
                       AND (SELECT max(received_at) FROM rides)
GROUP BY window_start, pu_location_id, pickup_count
HAVING pickup_count >= 3 AND 7 * pickup_count >= 3 * prior_week_count
