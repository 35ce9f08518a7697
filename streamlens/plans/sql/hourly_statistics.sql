-- Count and truncated mean per location and hour of event time.
SELECT location, time_bucket(INTERVAL '1 hour', event_time) AS window_start,
       time_bucket(INTERVAL '1 hour', event_time) + INTERVAL '1 hour' AS window_end,
       count(*)::BIGINT AS "count", (sum(temperature::BIGINT) // count(*))::INTEGER AS average_temperature
FROM readings
WHERE location IS NOT NULL AND temperature IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2, 3
