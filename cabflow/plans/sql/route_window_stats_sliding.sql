-- Route statistics in half hours that slide by 15 minutes.
SELECT to_timestamp((floor(epoch(dropoff) / 900) - steps_back) * 900) AS window_start,
       window_start + INTERVAL 30 MINUTES AS window_end,
       pu_location_id, do_location_id,
       avg(duration)::FLOAT AS avg_window_trip_duration_in_sec,
       coalesce(round(try_cast(avg(total_amount)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
                avg(total_amount))::FLOAT AS avg_window_total_amount,
       count(*) AS window_trip_count
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM {ride_facts})
WHERE dropoff IS NOT NULL
GROUP BY ALL
