SELECT * FROM (
  SELECT respondent, zone, date_local, count(*) AS n_hours,
         CAST((epoch(((date_local + 1)::TIMESTAMP AT TIME ZONE 'America/New_York'))
               - epoch((date_local::TIMESTAMP AT TIME ZONE 'America/New_York'))) / 3600 AS BIGINT) AS expected_hours
  FROM hourly GROUP BY respondent, zone, date_local)
WHERE n_hours <> expected_hours
