-- Route statistics per half hour of dropoff, with the local day that they are stored under.
SELECT (timezone('UTC', window_start) + INTERVAL 330 MINUTES)::DATE AS local_day, *
FROM {route_window_stats}
