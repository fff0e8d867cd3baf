SELECT respondent, zone, date_local, summer_year, alarm,
       CASE WHEN alarm THEN CAST(datediff('day', streak_start, date_local) AS BIGINT) END AS lead_days
FROM (
  SELECT *, min(CASE WHEN alarm THEN date_local END) OVER (PARTITION BY respondent, zone, summer_year, streak)
              AS streak_start
  FROM (
    SELECT *, sum(CASE WHEN alarm THEN 0 ELSE 1 END)
                OVER (PARTITION BY respondent, zone, summer_year ORDER BY date_local
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
    FROM (SELECT *, coalesce(df_peak_mw IS NOT NULL AND df_peak_mw >= bar_mw - 1000, false) AS alarm FROM rule_v2)))
WHERE is_top5
