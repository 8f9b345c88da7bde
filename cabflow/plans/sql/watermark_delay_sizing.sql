-- Rides whose half hour had closed when they arrived, per vendor and delay.
WITH fronts AS (
    SELECT vendor_id, dropoff_window,
           max(dropoff) OVER (ORDER BY epoch_us(received_at)
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM {ride_facts}
    WHERE dropoff <= received_at
)
SELECT vendor_id, delay_sec,
       count(*) AS ride_count,
       count(*) FILTER (dropoff_window + to_seconds(1800 + delay_sec) <= front) AS lost_count,
       lost_count / ride_count AS lost_share
FROM (SELECT *, unnest([60, 300, 1800, 7200, 86400]) AS delay_sec FROM fronts)
GROUP BY vendor_id, delay_sec
