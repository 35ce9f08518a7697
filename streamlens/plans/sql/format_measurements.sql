-- Readings as 'location,temperature' lines.
SELECT reading_id, location || ',' || temperature::VARCHAR AS line
FROM readings WHERE location IS NOT NULL AND temperature IS NOT NULL
