-- Each zone's spells of pickups at most ten minutes apart.
WITH marked AS (
    SELECT pu_location_id, pickup, total_amount,
           pickup > lag(pickup) OVER (PARTITION BY pu_location_id ORDER BY pickup)
                    + INTERVAL 10 MINUTES AS follows_gap
    FROM {ride_facts}
    WHERE pickup IS NOT NULL AND pu_location_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER so_far AS spell
    FROM marked
    WINDOW so_far AS (PARTITION BY pu_location_id ORDER BY pickup)
)
SELECT pu_location_id,
       min(pickup) AS session_start,
       max(pickup) + INTERVAL 10 MINUTES AS session_end,
       count(*) AS trip_count,
       sum(total_amount) AS total_amount_sum
FROM numbered
GROUP BY pu_location_id, spell
