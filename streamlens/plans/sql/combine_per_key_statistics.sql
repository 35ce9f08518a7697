-- The default combiner: count and truncated mean per location.
SELECT location, count(*)::BIGINT AS "count", (sum(temperature::BIGINT) // count(*))::INTEGER AS average_temperature
FROM readings WHERE location IS NOT NULL AND temperature IS NOT NULL GROUP BY 1
