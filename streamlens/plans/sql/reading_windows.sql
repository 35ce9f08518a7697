-- Each reading with the 10 s window holding its event time.
SELECT reading_id, event_time, time_bucket(INTERVAL '10 seconds', event_time) AS window_start,
       time_bucket(INTERVAL '10 seconds', event_time) + INTERVAL '10 seconds' AS window_end
FROM readings WHERE event_time IS NOT NULL
