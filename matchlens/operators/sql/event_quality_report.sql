-- Data-quality counts per league.
WITH t AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(event_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL THEN try_strptime(event_time, '%m/%d/%Y %H:%M:%S') END AS ts
  FROM match_events
)
SELECT league,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM match_events) d WHERE d.league = t.league) AS BIGINT) AS repeated_rows,
  CAST(count_if(home_team IS NULL OR away_team IS NULL) AS BIGINT) AS null_team,
  CAST(count_if(event_time IS NULL) AS BIGINT) AS null_time,
  CAST(count_if(minute IS NULL) AS BIGINT) AS null_minute,
  CAST(count_if(incident IS NULL) AS BIGINT) AS null_incident,
  CAST(count_if(event_time IS NOT NULL AND ts IS NULL) AS BIGINT) AS bad_time,
  CAST(count_if(incident IS NOT NULL AND incident NOT IN ('GOAL1', 'GOAL2', 'CR1', 'CR2', 'SHG1', 'SHG2', 'F1', 'F2', 'O1', 'O2', 'PEN1', 'PEN2', 'BLOCKED1', 'BLOCKED2', 'GK1', 'GK2', 'SHB1', 'SHB2', 'TI1', 'TI2', 'SHW1', 'SHW2')
        AND upper(regexp_replace(incident, '^\s+|\s+$', '', 'g')) IN ('GOAL1', 'GOAL2', 'CR1', 'CR2', 'SHG1', 'SHG2', 'F1', 'F2', 'O1', 'O2', 'PEN1', 'PEN2', 'BLOCKED1', 'BLOCKED2', 'GK1', 'GK2', 'SHB1', 'SHB2', 'TI1', 'TI2', 'SHW1', 'SHW2')) AS BIGINT) AS code_variants,
  CAST(count_if(minute = 0) AS BIGINT) AS pre_match_rows,
  CAST(count_if(coalesce(epoch(received_at) - epoch(ts) > 3600, false)) AS BIGINT) AS late_rows
FROM t GROUP BY league
