SELECT source, respondent, zone, n_valid, n_quarantined,
       CASE WHEN n_valid + n_quarantined > 0 THEN n_quarantined / (n_valid + n_quarantined) END AS rate,
       (n_valid + n_quarantined > 0) AND coalesce(n_quarantined / (n_valid + n_quarantined) < 0.005, false) AS ok
FROM (
  SELECT 'demand' AS source, respondent, zone, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
         count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined
  FROM classified_demand GROUP BY ALL
  UNION ALL
  SELECT 'weather', respondent, zone, count(*) FILTER (WHERE reason IS NULL),
         count(*) FILTER (WHERE reason IS NOT NULL)
  FROM loaded_readings GROUP BY ALL)
