-- Each ride beside its route's last mean that was published by its pickup.
WITH timed AS (FROM {ride_facts} WHERE has_route AND is_plausible),
figures AS (
    SELECT pu_location_id, do_location_id,
           dropoff_window AS basis_window_start,
           dropoff_window + INTERVAL 31 MINUTES AS published_at,
           avg(duration) AS estimate_sec
    FROM timed
    WHERE received_at <= published_at
    GROUP BY ALL
)
SELECT record_id, basis_window_start, estimate_sec, duration AS actual_sec
FROM timed
ASOF LEFT JOIN figures
       ON figures.pu_location_id = timed.pu_location_id
      AND figures.do_location_id = timed.do_location_id
      AND published_at <= pickup
