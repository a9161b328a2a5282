-- In-play events with a valid time and their counter flags.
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
)
SELECT match_id, home_team, away_team, event_time, incident, incident_number, minute, league, source_file, received_at,
  season,
  CAST(coalesce(incident = 'GOAL1', false) AS INTEGER) AS home_goals,
  CAST(coalesce(incident = 'GOAL2', false) AS INTEGER) AS away_goals,
  CAST(coalesce(incident = 'CR1', false) AS INTEGER) AS home_corners,
  CAST(coalesce(incident = 'CR2', false) AS INTEGER) AS away_corners,
  CAST(coalesce(incident = 'SHG1', false) AS INTEGER) AS home_shots_on_target,
  CAST(coalesce(incident = 'SHG2', false) AS INTEGER) AS away_shots_on_target,
  CAST(coalesce(incident = 'F1', false) AS INTEGER) AS home_fouls,
  CAST(coalesce(incident = 'F2', false) AS INTEGER) AS away_fouls,
  CAST(coalesce(incident = 'O1', false) AS INTEGER) AS home_offsides,
  CAST(coalesce(incident = 'O2', false) AS INTEGER) AS away_offsides,
  CAST(coalesce(incident = 'PEN1', false) AS INTEGER) AS home_penalties,
  CAST(coalesce(incident = 'PEN2', false) AS INTEGER) AS away_penalties,
  CAST(coalesce(incident = 'BLOCKED1', false) AS INTEGER) AS home_shots_blocked,
  CAST(coalesce(incident = 'BLOCKED2', false) AS INTEGER) AS away_shots_blocked,
  CAST(coalesce(incident = 'GK1', false) AS INTEGER) AS home_goal_kicks,
  CAST(coalesce(incident = 'GK2', false) AS INTEGER) AS away_goal_kicks,
  CAST(coalesce(incident = 'SHB1', false) AS INTEGER) AS home_shots_off_target,
  CAST(coalesce(incident = 'SHB2', false) AS INTEGER) AS away_shots_off_target,
  CAST(coalesce(incident = 'TI1', false) AS INTEGER) AS home_throw_ins,
  CAST(coalesce(incident = 'TI2', false) AS INTEGER) AS away_throw_ins,
  CAST(coalesce(incident = 'SHW1', false) AS INTEGER) AS home_shots_woodwork,
  CAST(coalesce(incident = 'SHW2', false) AS INTEGER) AS away_shots_woodwork
FROM counted
