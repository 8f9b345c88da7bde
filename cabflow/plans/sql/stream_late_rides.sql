-- Rides that ended over a minute behind their vendor's front.
SELECT record_id, vendor_id, tpep_dropoff_datetime,
       max(dropoff) OVER (PARTITION BY vendor_id ORDER BY epoch_us(received_at)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vendor_front,
       (epoch_us(vendor_front) - epoch_us(dropoff)) // 1000000 AS behind_sec
FROM {ride_facts}
WHERE vendor_id IS NOT NULL AND dropoff <= received_at
QUALIFY dropoff < vendor_front - INTERVAL 60 SECONDS
