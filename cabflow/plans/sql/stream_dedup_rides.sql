-- Each distinct ride once, without the all-null one.
SELECT * EXCLUDE (record_id, received_at) FROM rides
EXCEPT
SELECT nullif(COLUMNS(* EXCLUDE (record_id, received_at)),
              COLUMNS(* EXCLUDE (record_id, received_at)))
FROM rides
