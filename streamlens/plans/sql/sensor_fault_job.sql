-- Windows with readings outside -30 to 50 degrees, and their means with and without those.
WITH usable AS (
  SELECT *, time_bucket(INTERVAL '10 seconds', event_time) AS window_start, temperature NOT BETWEEN -30 AND 50 AS fault
  FROM readings WHERE location IS NOT NULL AND temperature IS NOT NULL AND event_time IS NOT NULL
)
SELECT location, window_start, window_start + INTERVAL '10 seconds' AS window_end,
       count(*) FILTER (WHERE fault)::BIGINT AS faults, count(*)::BIGINT AS "count",
       (sum(temperature::BIGINT) // count(*))::INTEGER AS average_temperature,
       (sum(temperature::BIGINT) FILTER (WHERE NOT fault) // nullif(count(*) FILTER (WHERE NOT fault), 0))::INTEGER AS plausible_average
FROM usable GROUP BY location, window_start HAVING bool_or(fault)
