-- Hourly means beside the archive's mean at the same place and hour of day.
WITH latest AS (
  SELECT * FROM weather_archive WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'weather-input-[^/]*\.txt')
  QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_path)
), fields AS (
  SELECT *, regexp_replace(line, ',+$', '') AS s, split_part(s, ',', 1) AS location, split_part(s, ',', 2) AS number FROM latest
), past AS (
  SELECT line_id, file_path, location, TRY_CAST(number AS INTEGER) AS temperature, modified_at AS event_time,
         CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS event_day
  FROM fields WHERE contains(s, ',') AND regexp_full_match(number, '[+-]?[0-9]+') AND TRY_CAST(number AS INTEGER) IS NOT NULL
), normals AS (
  SELECT location, epoch_us(event_time) // 3600000000 % 24 AS hour, count(*) AS n, (sum(temperature::BIGINT) // count(*))::INTEGER AS mean
  FROM past GROUP BY 1, 2
), hourly AS (
  SELECT location, time_bucket(INTERVAL '1 hour', event_time) AS window_start, count(*) AS "count",
         (sum(temperature::BIGINT) // count(*))::INTEGER AS average_temperature
  FROM readings WHERE location IS NOT NULL AND temperature IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT h.location, window_start, "count", average_temperature, coalesce(n, 0) AS normal_count, mean AS normal_temperature,
       average_temperature::BIGINT - mean AS departure
FROM hourly h LEFT JOIN normals p ON p.location = h.location AND p.hour = epoch_us(window_start) // 3600000000 % 24
