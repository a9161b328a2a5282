-- Hourly arrivals per league.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(event_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL THEN try_strptime(event_time, '%m/%d/%Y %H:%M:%S') END AS ts
  FROM match_events
)
SELECT league, date_trunc('hour', received_at) AS hour, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT match_id) AS BIGINT) AS matches,
  CAST(count_if(coalesce(epoch(received_at) - epoch(ts) > 3600, false)) AS BIGINT) AS late_rows,
  CAST(count_if(ts IS NULL) AS BIGINT) AS invalid_time_rows
FROM t GROUP BY ALL
