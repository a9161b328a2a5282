-- Per team, season and venue.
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
team_rows AS (
  SELECT league, match_id, season, 'home' AS venue, home_team AS team, away_team AS opponent, kickoff_ts,
         home_goals AS goals_for, away_goals AS goals_against FROM match_rows
  UNION ALL
  SELECT league, match_id, season, 'away', away_team, home_team, kickoff_ts, away_goals, home_goals FROM match_rows
),
team_results AS (
  SELECT *,
    CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L' ELSE 'D' END AS outcome,
    CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for < goals_against THEN 0 ELSE 1 END AS points
  FROM team_rows
)
SELECT league, season, team, venue, CAST(count(*) AS BIGINT) AS played,
  avg(CASE WHEN outcome = 'W' THEN 1.0 ELSE 0.0 END) AS win_rate,
  avg(points) AS points_per_match,
  CAST(sum(goals_for - goals_against) AS BIGINT) AS goal_difference
FROM team_results GROUP BY ALL
