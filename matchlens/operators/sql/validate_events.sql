-- Quarantined event rows with the first failing check.
SELECT * FROM (
  SELECT *,
    CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'null_team'
         WHEN event_time IS NULL THEN 'null_time'
         WHEN NOT (regexp_full_match(event_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(event_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL) THEN 'bad_time'
         WHEN minute IS NULL THEN 'null_minute'
         WHEN incident IS NULL THEN 'null_incident' END AS reason
  FROM match_events
) WHERE reason IS NOT NULL
