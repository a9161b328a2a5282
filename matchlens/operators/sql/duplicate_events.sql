-- Rows delivered more than once.
SELECT match_id, home_team, away_team, event_time, incident, incident_number, minute, league, source_file, received_at,
  CAST(count(*) AS BIGINT) AS copies
FROM match_events
GROUP BY ALL
HAVING count(*) >= 2
