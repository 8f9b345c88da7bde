-- What an all-or-nothing load takes from each file.
SELECT file_name,
       count(line_no) AS data_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       first_bad_line IS NULL AS accepted,
       if(accepted, data_lines, 0) AS loaded_rides,
       if(accepted, coalesce(sum(total_amount), 0), 0) AS loaded_total
FROM (SELECT DISTINCT file_name FROM ride_csv_lines)
LEFT JOIN {parsed_lines} USING (file_name)
GROUP BY file_name
