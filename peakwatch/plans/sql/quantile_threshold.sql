SELECT coalesce(f.respondent, t.respondent) AS respondent, coalesce(f.zone, t.zone) AS zone,
       f.floor_mw, t.tail_u_mw, t.n_exceed, t.n_days
FROM floors f FULL JOIN (
  SELECT respondent, zone, any_value(u) AS tail_u_mw, count(*) FILTER (WHERE daily_peak_mw > u) AS n_exceed,
         count(*) AS n_days
  FROM (SELECT *, quantile_cont(daily_peak_mw, 0.9) OVER (PARTITION BY respondent, zone) AS u
        FROM labels WHERE is_complete_summer AND daily_peak_mw IS NOT NULL)
  GROUP BY respondent, zone) t USING (respondent, zone)
