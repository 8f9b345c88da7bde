-- Gaps of more than ten minutes in a vendor's feed.
WITH arrivals AS (
    SELECT vendor_id, received_at AS last_seen,
           lead(received_at) OVER (PARTITION BY vendor_id ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT vendor_id, received_at FROM rides WHERE vendor_id IS NOT NULL)
),
gaps AS (
    SELECT *,
           epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM rides)))
               - epoch_us(last_seen) AS micros
    FROM arrivals
)
SELECT vendor_id, last_seen, resumed_at, micros // 1000000 AS silent_sec
FROM gaps
WHERE micros > 600000000
