-- 'location,count,mean' lines per location and 10 s window.
SELECT location, window_start, window_end,
       location || ',' || "count"::VARCHAR || ',' || average_temperature::VARCHAR AS line
FROM (
  SELECT location, time_bucket(INTERVAL '10 seconds', event_time) AS window_start,
         time_bucket(INTERVAL '10 seconds', event_time) + INTERVAL '10 seconds' AS window_end,
         count(*)::BIGINT AS "count", (sum(temperature::BIGINT) // count(*))::INTEGER AS average_temperature
  FROM readings
  WHERE location IS NOT NULL AND temperature IS NOT NULL AND event_time IS NOT NULL
  GROUP BY 1, 2, 3)
