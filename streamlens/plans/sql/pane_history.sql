-- Every on-time and cumulative late pane per location and 10 s window.
WITH usable AS (
  SELECT *, epoch_us(arrival_time) // 1000000 AS batch,
         time_bucket(INTERVAL '10 seconds', event_time) AS window_start
  FROM readings WHERE location IS NOT NULL AND temperature IS NOT NULL AND event_time IS NOT NULL
), per_batch AS (
  SELECT batch, max(event_time) AS mx FROM usable GROUP BY batch
), marks AS (
  SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM per_batch
), labelled AS (
  SELECT u.*, m.watermark,
         CASE WHEN m.watermark IS NULL OR m.watermark < u.window_start + INTERVAL '10 seconds' THEN 'on_time'
              WHEN m.watermark < u.window_start + INTERVAL '30 seconds' THEN 'late'
              ELSE 'dropped' END AS status
  FROM usable u JOIN marks m USING (batch)
), steps AS (
  SELECT location, window_start, NULL::BIGINT AS batch, count(*) AS n, sum(temperature::BIGINT) AS s
  FROM labelled WHERE status = 'on_time' GROUP BY 1, 2
  UNION ALL
  SELECT location, window_start, batch, count(*), sum(temperature::BIGINT)
  FROM labelled WHERE status = 'late' GROUP BY 1, 2, 3
), panes AS (
  SELECT location, window_start, window_start + INTERVAL '10 seconds' AS window_end,
         (row_number() OVER w - 1)::INTEGER AS pane_index,
         CASE WHEN batch IS NULL THEN 'on_time' ELSE 'late' END AS timing,
         (sum(n) OVER w)::BIGINT AS "count",
         ((sum(s) OVER w) // (sum(n) OVER w))::INTEGER AS average_temperature
  FROM steps
  WINDOW w AS (PARTITION BY location, window_start ORDER BY batch NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM panes
