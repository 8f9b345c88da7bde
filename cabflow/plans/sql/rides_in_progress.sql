-- Fleet load per half hour.
WITH spans AS (
    SELECT epoch_us(pickup) AS begins, epoch_us(dropoff) AS ends,
           unnest(range(epoch_us(pickup_window), epoch_us(dropoff), 1800000000)) AS opens
    FROM {ride_facts}
    WHERE is_plausible
),
events AS (
    SELECT opens, greatest(begins, opens) - opens AS instant, 1 AS change FROM spans
    UNION ALL
    SELECT opens, least(ends - opens, 1800000000), -1 FROM spans
)
SELECT to_timestamp(opens // 1000000) AS window_start,
       count(*) // 2 AS active_rides,
       sum(-change * instant) / 1000000 AS busy_seconds,
       max(under_way)::BIGINT AS peak_rides
FROM (SELECT *, sum(change) OVER (PARTITION BY opens ORDER BY instant) AS under_way FROM events)
GROUP BY opens
