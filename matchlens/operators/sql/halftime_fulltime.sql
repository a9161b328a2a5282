-- Matches by half-time and full-time result.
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
per AS (
  SELECT league,
    count_if(incident = 'GOAL1' AND minute BETWEEN 1 AND 45) AS hth,
    count_if(incident = 'GOAL2' AND minute BETWEEN 1 AND 45) AS hta,
    count_if(incident = 'GOAL1') AS hg,
    count_if(incident = 'GOAL2') AS ag
  FROM counted WHERE home_team IS NOT NULL AND away_team IS NOT NULL
  GROUP BY league, match_id, home_team, away_team, season
)
SELECT league,
  CASE WHEN hth > hta THEN 'H' WHEN hth < hta THEN 'A' ELSE 'D' END AS ht_result,
  CASE WHEN hg > ag THEN 'H' WHEN hg < ag THEN 'A' ELSE 'D' END AS ft_result,
  CAST(count(*) AS BIGINT) AS matches
FROM per GROUP BY ALL
