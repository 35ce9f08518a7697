-- Lines and kept greetings per 10-minute window of modification time.
SELECT time_bucket(INTERVAL '10 minutes', modified_at) AS window_start,
       time_bucket(INTERVAL '10 minutes', modified_at) + INTERVAL '10 minutes' AS window_end,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE starts_with(lower(replace(line, 'İ', 'i' || chr(775))), 'hello'))::BIGINT AS kept
FROM greeting_lines GROUP BY 1, 2
