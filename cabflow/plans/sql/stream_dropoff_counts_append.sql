-- Closed half hours of a day-by-day stream, which drops rides by the mark of two days before.
WITH usable AS (
    SELECT *, dropoff_window AS window_start, window_start + INTERVAL 30 MINUTES AS window_end
    FROM {ride_facts}
    WHERE dropoff <= received_at
),
marks AS (
    SELECT received_day,
           greatest(to_timestamp(0),
                    max(max(dropoff) FILTER (dropoff <= received_at)) OVER (ORDER BY received_day)
                    - INTERVAL 60 SECONDS) AS mark
    FROM {ride_facts}
    GROUP BY received_day
),
cutoffs AS (
    SELECT received_day, lag(mark, 2, to_timestamp(0)) OVER (ORDER BY received_day) AS cutoff
    FROM marks
)
SELECT window_start, window_end, do_location_id, count(*) AS trip_dropoff_count
FROM usable
JOIN cutoffs USING (received_day)
WHERE window_end > cutoff AND window_end <= (SELECT max(mark) FROM marks)
GROUP BY ALL
