-- Files a folder watch reads: matching names, each path at its first arrival.
WITH arrivals AS (
  SELECT file_path, arrived_at, min(modified_at) AS modified_at, count(*)::BIGINT AS lines
  FROM weather_lines
  WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'weather-input-[^/]*\.txt')
  GROUP BY 1, 2
), first_arrivals AS (
  SELECT file_path, arrived_at, modified_at, lines FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at) = 1
)
SELECT file_path, arrived_at, modified_at, lines FROM first_arrivals
