-- Statistic totals per team and season, for and against.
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
sides AS (
  SELECT league, season, home_team AS team, home_goals AS goals_for, away_goals AS goals_against, home_corners AS corners_for, away_corners AS corners_against, home_shots_on_target AS shots_on_target_for, away_shots_on_target AS shots_on_target_against, home_fouls AS fouls_for, away_fouls AS fouls_against, home_offsides AS offsides_for, away_offsides AS offsides_against, home_penalties AS penalties_for, away_penalties AS penalties_against, home_shots_blocked AS shots_blocked_for, away_shots_blocked AS shots_blocked_against, home_goal_kicks AS goal_kicks_for, away_goal_kicks AS goal_kicks_against, home_shots_off_target AS shots_off_target_for, away_shots_off_target AS shots_off_target_against, home_throw_ins AS throw_ins_for, away_throw_ins AS throw_ins_against, home_shots_woodwork AS shots_woodwork_for, away_shots_woodwork AS shots_woodwork_against FROM match_rows
  UNION ALL
  SELECT league, season, away_team, away_goals, home_goals, away_corners, home_corners, away_shots_on_target, home_shots_on_target, away_fouls, home_fouls, away_offsides, home_offsides, away_penalties, home_penalties, away_shots_blocked, home_shots_blocked, away_goal_kicks, home_goal_kicks, away_shots_off_target, home_shots_off_target, away_throw_ins, home_throw_ins, away_shots_woodwork, home_shots_woodwork FROM match_rows
)
SELECT league, season, team, CAST(count(*) AS BIGINT) AS matches,
  CAST(sum(goals_for) AS BIGINT) AS goals_for,
  CAST(sum(goals_against) AS BIGINT) AS goals_against,
  CAST(sum(corners_for) AS BIGINT) AS corners_for,
  CAST(sum(corners_against) AS BIGINT) AS corners_against,
  CAST(sum(shots_on_target_for) AS BIGINT) AS shots_on_target_for,
  CAST(sum(shots_on_target_against) AS BIGINT) AS shots_on_target_against,
  CAST(sum(fouls_for) AS BIGINT) AS fouls_for,
  CAST(sum(fouls_against) AS BIGINT) AS fouls_against,
  CAST(sum(offsides_for) AS BIGINT) AS offsides_for,
  CAST(sum(offsides_against) AS BIGINT) AS offsides_against,
  CAST(sum(penalties_for) AS BIGINT) AS penalties_for,
  CAST(sum(penalties_against) AS BIGINT) AS penalties_against,
  CAST(sum(shots_blocked_for) AS BIGINT) AS shots_blocked_for,
  CAST(sum(shots_blocked_against) AS BIGINT) AS shots_blocked_against,
  CAST(sum(goal_kicks_for) AS BIGINT) AS goal_kicks_for,
  CAST(sum(goal_kicks_against) AS BIGINT) AS goal_kicks_against,
  CAST(sum(shots_off_target_for) AS BIGINT) AS shots_off_target_for,
  CAST(sum(shots_off_target_against) AS BIGINT) AS shots_off_target_against,
  CAST(sum(throw_ins_for) AS BIGINT) AS throw_ins_for,
  CAST(sum(throw_ins_against) AS BIGINT) AS throw_ins_against,
  CAST(sum(shots_woodwork_for) AS BIGINT) AS shots_woodwork_for,
  CAST(sum(shots_woodwork_against) AS BIGINT) AS shots_woodwork_against
FROM sides GROUP BY league, season, team
