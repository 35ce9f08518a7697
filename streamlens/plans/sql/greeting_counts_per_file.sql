-- Per message file: lines and kept greetings.
SELECT file_path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE starts_with(lower(replace(line, 'İ', 'i' || chr(775))), 'hello'))::BIGINT AS kept
FROM greeting_lines GROUP BY 1
