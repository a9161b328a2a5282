-- Delivered files per league: match files, notes, re-deliveries, header layouts, empty files, data lines.
WITH f AS (
  SELECT *, file_name LIKE '%.csv' AS is_csv,
    replace(split_part(body, chr(10), 1), '"', '') AS header,
    len(list_filter(string_split(body, chr(10))[2:], lambda x: x <> '')) AS lines
  FROM feed_files
),
names AS (
  SELECT league, file_name, count(*) AS n FROM f WHERE is_csv GROUP BY ALL
),
known AS (
  SELECT DISTINCT league, source_file AS file_name FROM match_events
),
redelivered AS (
  SELECT n.league, count(*) AS redelivered
  FROM names n LEFT JOIN known k USING (league, file_name)
  WHERE n.n > 1 OR k.file_name IS NOT NULL
  GROUP BY n.league
)
SELECT f.league,
  CAST(count(*) AS BIGINT) AS files,
  CAST(count_if(is_csv) AS BIGINT) AS csv_files,
  CAST(count_if(NOT is_csv) AS BIGINT) AS other_files,
  CAST(coalesce(any_value(r.redelivered), 0) AS BIGINT) AS redelivered,
  CAST(count_if(is_csv AND header <> 'RBallID,HomeTeam,AwayTeam,Timestamp,Incident,IncidentNumber,Minute') AS BIGINT) AS nonstandard_header,
  CAST(count_if(is_csv AND lines = 0) AS BIGINT) AS header_only,
  CAST(coalesce(sum(CASE WHEN is_csv THEN lines ELSE 0 END), 0) AS BIGINT) AS data_lines
FROM f LEFT JOIN redelivered r USING (league)
GROUP BY f.league
