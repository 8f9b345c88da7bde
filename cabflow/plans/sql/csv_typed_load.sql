-- The rides of all well-formed CSV lines.
SELECT * EXCLUDE (reason, bad_field, line_text)
FROM {parsed_lines}
WHERE reason IS NULL
