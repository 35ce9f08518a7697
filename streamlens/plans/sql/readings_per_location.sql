-- Readings sent per location.
SELECT location, count(*)::BIGINT AS "count" FROM readings WHERE location IS NOT NULL GROUP BY 1
