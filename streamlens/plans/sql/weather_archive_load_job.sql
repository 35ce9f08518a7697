-- Good lines of each archived weather file's latest arrival (ASCII digits only).
WITH latest AS (
  SELECT * FROM weather_archive WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'weather-input-[^/]*\.txt')
  QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_path)
), fields AS (
  SELECT *, regexp_replace(line, ',+$', '') AS s, split_part(s, ',', 1) AS location, split_part(s, ',', 2) AS number FROM latest
), past AS (
  SELECT line_id, file_path, location, TRY_CAST(number AS INTEGER) AS temperature, modified_at AS event_time,
         CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS event_day
  FROM fields WHERE contains(s, ',') AND regexp_full_match(number, '[+-]?[0-9]+') AND TRY_CAST(number AS INTEGER) IS NOT NULL
)
SELECT line_id, file_path, location, temperature, event_time, event_day FROM past
