-- Route statistics with the first and last day of arrival.
SELECT pu_location_id, do_location_id,
       avg(duration)::FLOAT AS avg_trip_duration_in_sec,
       avg(total_amount)::FLOAT AS avg_total_amount,
       count(*) AS trip_count,
       min(received_day) AS first_load,
       max(received_day) AS last_load
FROM {ride_facts}
GROUP BY ALL
