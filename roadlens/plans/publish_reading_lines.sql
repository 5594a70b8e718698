-- Each stored line as a JSON string message: the line plus one line feed.
SELECT file_name, line_no, CAST(to_json(line || chr(10)) AS VARCHAR) AS value FROM reading_lines
