-- Totals over five median absolute deviations from their route's median.
WITH charges AS (
    SELECT record_id, pu_location_id, do_location_id, total_amount,
           quantile_disc(total_amount::DOUBLE, 0.5) OVER route AS route_median
    FROM {ride_facts}
    WHERE has_route AND isfinite(total_amount) AND total_amount > 0
    WINDOW route AS (PARTITION BY pu_location_id, do_location_id)
    QUALIFY count(*) OVER route >= 20
)
SELECT *, quantile_disc(abs(total_amount - route_median), 0.5) OVER route AS route_mad
FROM charges
WINDOW route AS (PARTITION BY pu_location_id, do_location_id)
QUALIFY abs(total_amount - route_median) > 5 * greatest(route_mad, 1)
