-- How often each distinct kept greeting occurs.
SELECT line, count(*)::BIGINT AS "count"
FROM (SELECT lower(replace(line, 'İ', 'i' || chr(775))) AS line FROM greeting_lines) WHERE starts_with(line, 'hello') GROUP BY 1
