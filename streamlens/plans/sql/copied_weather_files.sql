-- Watched files with the same numbered lines as an earlier one.
WITH first_arrival AS (
  SELECT file_path, min(arrived_at) AS arrived_at FROM weather_lines
  WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'weather-input-[^/]*\.txt') GROUP BY 1
), files AS (
  SELECT file_path, arrived_at, count(*)::BIGINT AS lines, list_sort(list({'n': line_no, 'l': line})) AS content
  FROM weather_lines JOIN first_arrival USING (file_path, arrived_at) GROUP BY 1, 2
), placed AS (
  SELECT *, first(file_path) OVER (PARTITION BY content ORDER BY arrived_at, file_path) AS original_path FROM files
)
SELECT file_path, original_path, arrived_at, lines FROM placed WHERE file_path <> original_path
