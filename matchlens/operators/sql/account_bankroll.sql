-- Running profit, stake and drawdown per account.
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
per_match AS (
  SELECT league, match_id, min(kickoff_ts) AS kickoff, count(DISTINCT result) AS results, min(result) AS result
  FROM match_rows GROUP BY ALL
),
settled AS (
  SELECT b.*, p.kickoff, p.results, p.result AS match_result,
    CASE WHEN b.status IN ('cancelled', 'void') THEN b.status
         WHEN b.stake IS NULL OR b.stake <= 0 OR b.odds_taken <= 1 THEN 'invalid'
         WHEN p.kickoff IS NULL THEN 'unknown_match'
         WHEN epoch(b.placed_at) > epoch(p.kickoff) THEN 'late'
         WHEN p.results > 1 THEN 'unresolved'
         WHEN b.outcome = p.result THEN 'won'
         ELSE 'lost' END AS settlement
  FROM bet_ledger b LEFT JOIN per_match p USING (league, match_id)
),
ledger AS (
  SELECT bet_id, account, league, match_id, bookmaker, outcome, stake, odds_taken, placed_at,
    CASE WHEN settlement IN ('won', 'lost') THEN match_result END AS result, settlement,
    CASE WHEN settlement = 'won' THEN stake * (odds_taken - 1)
         WHEN settlement = 'lost' THEN -stake
         WHEN settlement IN ('cancelled', 'void', 'late') THEN 0.0 END AS profit
  FROM settled
),
run AS (
  SELECT account, bet_id, placed_at, profit,
    row_number() OVER w AS seq,
    sum(profit) OVER w AS running_profit,
    sum(stake) OVER w AS running_staked
  FROM ledger WHERE settlement IN ('won', 'lost')
  WINDOW w AS (PARTITION BY account ORDER BY placed_at, bet_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
peaked AS (
  SELECT *, greatest(max(running_profit) OVER (PARTITION BY account ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS peak
  FROM run
)
SELECT account, CAST(seq AS BIGINT) AS seq, bet_id, placed_at, profit, running_profit, running_staked, peak,
  peak - running_profit AS drawdown
FROM peaked
