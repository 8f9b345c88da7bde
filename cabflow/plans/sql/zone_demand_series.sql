-- A gapless half-hour series per listed zone.
WITH events AS (
    SELECT pickup_window AS window_start, pu_location_id AS location_id, true AS is_pickup
    FROM {ride_facts}
    UNION ALL
    SELECT dropoff_window, do_location_id, false FROM {ride_facts}
),
half_hours AS (
    SELECT generate_series(floor(epoch(min(received_at)) / 1800)::BIGINT,
                           floor(epoch(max(received_at)) / 1800)::BIGINT)
    FROM rides
),
grid AS (
    SELECT location_id, to_timestamp(1800 * unnest((FROM half_hours))) AS window_start
    FROM taxi_zones
)
SELECT location_id, window_start,
       count(*) FILTER (is_pickup) AS pickup_count,
       count(*) FILTER (NOT is_pickup) AS dropoff_count,
       avg(pickup_count) OVER (in_order ROWS 3 PRECEDING) AS pickup_mean_2h,
       (sum(dropoff_count - pickup_count) OVER in_order)::BIGINT AS running_net_inflow
FROM grid
LEFT JOIN events USING (location_id, window_start)
GROUP BY location_id, window_start
WINDOW in_order AS (PARTITION BY location_id ORDER BY window_start)
