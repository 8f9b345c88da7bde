-- Shared by other statements: each CSV line after the header, typed, with its first fault.
WITH fields(place, field, kind) AS (
    VALUES (1, 'vendor_id', 'integer'), (2, 'tpep_pickup_datetime', 'time'),
           (3, 'tpep_dropoff_datetime', 'time'), (4, 'passenger_count', 'integer'),
           (5, 'trip_distance', 'float'), (6, 'rate_code_id', 'integer'),
           (8, 'pu_location_id', 'integer'), (9, 'do_location_id', 'integer'),
           (10, 'payment_type', 'integer'), (11, 'fare_amount', 'float'), (12, 'extra', 'float'),
           (13, 'mta_tax', 'float'), (14, 'tip_amount', 'float'), (15, 'tolls_amount', 'float'),
           (16, 'improvement_surcharge', 'float'), (17, 'total_amount', 'float'),
           (18, 'congestion_surcharge', 'float')
),
lines AS (
    SELECT *,
           [CASE WHEN cell LIKE '"%'
                 THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                      || regexp_replace(cell, '^"(?:[^"]|"")*"?', '')
                 ELSE cell END
            FOR cell IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
           ] AS cells
    FROM ride_csv_lines
    WHERE line_no <> 1
),
faults AS (
    SELECT file_name, line_no,
           arg_min(if(trim(cell, ' ') = '', 'empty_cell', 'bad_' || kind), place) AS fault,
           arg_min(field, place) AS field
    FROM (SELECT file_name, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
          FROM lines)
    JOIN fields USING (place)
    WHERE NOT CASE kind
        WHEN 'integer' THEN regexp_full_match(cell, ' *[+-]?\d+ *')
                            AND try_cast(cell AS INTEGER) IS NOT NULL
        WHEN 'float' THEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                          AND coalesce(isfinite(try_cast(cell AS FLOAT)), false)
        ELSE regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND cell >= '0001'
             AND try_strptime(cell, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    END
    GROUP BY file_name, line_no
)
SELECT file_name, line_no,
       try_cast(cells[1] AS INTEGER) AS vendor_id,
       try_cast(cells[2] || '+05:30' AS TIMESTAMPTZ) AS tpep_pickup_datetime,
       try_cast(cells[3] || '+05:30' AS TIMESTAMPTZ) AS tpep_dropoff_datetime,
       try_cast(cells[4] AS INTEGER) AS passenger_count,
       try_cast(cells[5] AS FLOAT) AS trip_distance,
       try_cast(cells[6] AS INTEGER) AS rate_code_id,
       cells[7] AS store_and_fwd_flag,
       try_cast(cells[8] AS INTEGER) AS pu_location_id,
       try_cast(cells[9] AS INTEGER) AS do_location_id,
       try_cast(cells[10] AS INTEGER) AS payment_type,
       try_cast(cells[11] AS FLOAT) AS fare_amount,
       try_cast(cells[12] AS FLOAT) AS extra,
       try_cast(cells[13] AS FLOAT) AS mta_tax,
       try_cast(cells[14] AS FLOAT) AS tip_amount,
       try_cast(cells[15] AS FLOAT) AS tolls_amount,
       try_cast(cells[16] AS FLOAT) AS improvement_surcharge,
       try_cast(cells[17] AS FLOAT) AS total_amount,
       try_cast(cells[18] AS FLOAT) AS congestion_surcharge,
       if(len(cells) < 18, 'short_row', fault) AS reason,
       if(len(cells) < 18, NULL, field) AS bad_field,
       line_text
FROM lines
LEFT JOIN faults USING (file_name, line_no)
