-- The malformed CSV lines with their first fault.
SELECT file_name, line_no, reason, bad_field, line_text
FROM {parsed_lines}
WHERE reason IS NOT NULL
