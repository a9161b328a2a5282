-- Running score after every goal.
WITH counted AS (
  SELECT *,
    CAST(year(event_ts) - CASE WHEN month(event_ts) < 8 THEN 1 ELSE 0 END AS VARCHAR) || '-' ||
    CAST(year(event_ts) - CASE WHEN month(event_ts) < 8 THEN 1 ELSE 0 END + 1 AS VARCHAR) AS season
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(event_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(event_time, '%m/%d/%Y %H:%M:%S') END AS event_ts
    FROM match_events
    WHERE minute > 0
  )
  WHERE event_ts IS NOT NULL
),
goals AS (
  SELECT league, match_id, home_team, away_team, season, event_ts, minute, incident,
    row_number() OVER w AS seq,
    sum(CASE WHEN incident = 'GOAL1' THEN 1 ELSE 0 END) OVER w AS hs,
    sum(CASE WHEN incident = 'GOAL2' THEN 1 ELSE 0 END) OVER w AS aws
  FROM counted
  WHERE incident IN ('GOAL1', 'GOAL2') AND home_team IS NOT NULL AND away_team IS NOT NULL
  WINDOW w AS (PARTITION BY league, match_id, home_team, away_team, season
               ORDER BY event_ts, incident_number, incident ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT league, match_id, home_team, away_team, season, CAST(seq AS INTEGER) AS goal_seq, event_ts, minute,
  CASE WHEN incident = 'GOAL1' THEN 'home' ELSE 'away' END AS scorer,
  CAST(hs AS BIGINT) AS home_score, CAST(aws AS BIGINT) AS away_score
FROM goals
