-- Route statistics per local day of dropoff.
SELECT timezone('UTC', dropoff_day - INTERVAL 330 MINUTES) AS window_start,
       window_start + INTERVAL 24 HOURS AS window_end,
       pu_location_id, do_location_id,
       avg(duration)::FLOAT AS avg_window_trip_duration_in_sec,
       coalesce(round(try_cast(avg(total_amount)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
                avg(total_amount))::FLOAT AS avg_window_total_amount,
       count(*) AS window_trip_count
FROM {ride_facts}
WHERE dropoff IS NOT NULL
GROUP BY ALL
