-- The five busiest routes of each half hour.
WITH counts AS (
    SELECT dropoff_window AS window_start, pu_location_id, do_location_id, count(*) AS trip_count
    FROM {ride_facts}
    WHERE has_route AND dropoff IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 30 MINUTES AS window_end,
       (row_number() OVER ranking)::INTEGER AS place,
       pu_location_id, do_location_id, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY window_start) AS window_share
FROM counts
WINDOW ranking AS (PARTITION BY window_start
                   ORDER BY trip_count DESC, pu_location_id, do_location_id)
QUALIFY place <= 5
