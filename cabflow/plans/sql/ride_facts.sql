-- Shared by other statements: each landed ride with its duration, half hours and local days.
SELECT *,
       tpep_pickup_datetime AS pickup,
       tpep_dropoff_datetime AS dropoff,
       (epoch_us(dropoff) - epoch_us(pickup)) // 1000000 AS duration,
       pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AS has_route,
       duration BETWEEN 1 AND 10800 AS is_plausible,
       to_timestamp(floor(epoch(pickup) / 1800) * 1800) AS pickup_window,
       to_timestamp(floor(epoch(dropoff) / 1800) * 1800) AS dropoff_window,
       (timezone('UTC', pickup) + INTERVAL 330 MINUTES) AS local_pickup,
       (timezone('UTC', dropoff) + INTERVAL 330 MINUTES)::DATE AS dropoff_day,
       (timezone('UTC', received_at) + INTERVAL 330 MINUTES)::DATE AS received_day
FROM rides
