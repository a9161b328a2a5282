-- Team names differing only in case, outer white space or Unicode form.
WITH names AS (
  SELECT league, home_team AS raw_name FROM match_events WHERE home_team IS NOT NULL
  UNION ALL
  SELECT league, away_team FROM match_events WHERE away_team IS NOT NULL
),
counted AS (
  SELECT league, raw_name, count(*) AS rows,
    lower(regexp_replace(nfc_normalize(raw_name), '^\s+|\s+$', '', 'g')) AS canonical
  FROM names GROUP BY league, raw_name
)
SELECT league, raw_name, canonical, CAST(rows AS BIGINT) AS rows,
  CAST(count(*) OVER (PARTITION BY league, canonical) AS BIGINT) AS variants
FROM counted
QUALIFY count(*) OVER (PARTITION BY league, canonical) >= 2
