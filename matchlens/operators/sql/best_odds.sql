-- Best closing price per match and outcome.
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
matches AS (
  SELECT league, match_id, home_team, away_team, season,
  CAST(count_if(incident = 'GOAL1') AS BIGINT) AS home_goals,
  CAST(count_if(incident = 'GOAL2') AS BIGINT) AS away_goals,
  CAST(count_if(incident = 'CR1') AS BIGINT) AS home_corners,
  CAST(count_if(incident = 'CR2') AS BIGINT) AS away_corners,
  CAST(count_if(incident = 'SHG1') AS BIGINT) AS home_shots_on_target,
  CAST(count_if(incident = 'SHG2') AS BIGINT) AS away_shots_on_target,
  CAST(count_if(incident = 'F1') AS BIGINT) AS home_fouls,
  CAST(count_if(incident = 'F2') AS BIGINT) AS away_fouls,
  CAST(count_if(incident = 'O1') AS BIGINT) AS home_offsides,
  CAST(count_if(incident = 'O2') AS BIGINT) AS away_offsides,
  CAST(count_if(incident = 'PEN1') AS BIGINT) AS home_penalties,
  CAST(count_if(incident = 'PEN2') AS BIGINT) AS away_penalties,
  CAST(count_if(incident = 'BLOCKED1') AS BIGINT) AS home_shots_blocked,
  CAST(count_if(incident = 'BLOCKED2') AS BIGINT) AS away_shots_blocked,
  CAST(count_if(incident = 'GK1') AS BIGINT) AS home_goal_kicks,
  CAST(count_if(incident = 'GK2') AS BIGINT) AS away_goal_kicks,
  CAST(count_if(incident = 'SHB1') AS BIGINT) AS home_shots_off_target,
  CAST(count_if(incident = 'SHB2') AS BIGINT) AS away_shots_off_target,
  CAST(count_if(incident = 'TI1') AS BIGINT) AS home_throw_ins,
  CAST(count_if(incident = 'TI2') AS BIGINT) AS away_throw_ins,
  CAST(count_if(incident = 'SHW1') AS BIGINT) AS home_shots_woodwork,
  CAST(count_if(incident = 'SHW2') AS BIGINT) AS away_shots_woodwork,
  min(event_ts) AS kickoff_ts
  FROM counted
  WHERE home_team IS NOT NULL AND away_team IS NOT NULL
  GROUP BY league, match_id, home_team, away_team, season
),
match_rows AS (
  SELECT *, CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals < away_goals THEN 'A' ELSE 'D' END AS result
  FROM matches
),
kick AS (SELECT league, match_id, min(kickoff_ts) AS kickoff FROM match_rows GROUP BY ALL),
q AS (
  SELECT DISTINCT quote_id, bookmaker, league, match_id, outcome AS raw_outcome, odds, quoted_at, received_at,
    CASE upper(trim(outcome, ' 	')) WHEN 'H' THEN 'H' WHEN 'HOME' THEN 'H' WHEN 'D' THEN 'D' WHEN 'DRAW' THEN 'D'
         WHEN 'A' THEN 'A' WHEN 'AWAY' THEN 'A' END AS outcome
  FROM odds_quotes
),
checked AS (
  SELECT q.*, k.kickoff,
    CASE WHEN q.outcome IS NULL THEN 'bad_outcome'
         WHEN q.odds IS NULL OR q.odds <= 1.0 THEN 'bad_odds'
         WHEN k.kickoff IS NULL THEN 'unknown_match'
         WHEN epoch(q.quoted_at) > epoch(k.kickoff) THEN 'after_kickoff' END AS reason
  FROM q LEFT JOIN kick k USING (league, match_id)
),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
closing AS (
  SELECT league, match_id, bookmaker, outcome,
    arg_max(odds, (quoted_at, quote_id)) AS book_odds,
    max(quoted_at) AS quoted_at,
    arg_max(quote_id, (quoted_at, quote_id)) AS quote_id
  FROM valid GROUP BY league, match_id, bookmaker, outcome
)
SELECT league, match_id, outcome, max(book_odds) AS book_odds,
  arg_min(bookmaker, (-book_odds, bookmaker)) AS bookmaker, CAST(count(*) AS BIGINT) AS bookmakers
FROM closing GROUP BY ALL
