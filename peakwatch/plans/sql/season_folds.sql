SELECT respondent, zone, fold_year, date_local, role, floor_tr,
       coalesce(s2d_top5_cutoff, floor_tr) AS cutoff_filled,
       df_peak_mw - coalesce(s2d_top5_cutoff, floor_tr) AS df_vs_cutoff_filled, is_top5
FROM (
  SELECT r.*, f.fold_year, CASE WHEN r.summer_year = f.fold_year THEN 'test' ELSE 'train' END AS role,
         (SELECT quantile_cont(t.df_peak_mw, 0.75) FROM labelled t
          WHERE t.respondent = r.respondent AND t.zone = r.zone AND t.summer_year <> f.fold_year
            AND t.recent_max_7d IS NOT NULL AND t.df_peak_mw IS NOT NULL AND t.temp_fc_max IS NOT NULL) AS floor_tr
  FROM labelled r
  JOIN (SELECT respondent, zone, summer_year AS fold_year FROM labelled
        WHERE recent_max_7d IS NOT NULL AND df_peak_mw IS NOT NULL AND temp_fc_max IS NOT NULL
        GROUP BY ALL) f USING (respondent, zone)
  WHERE r.recent_max_7d IS NOT NULL AND r.df_peak_mw IS NOT NULL AND r.temp_fc_max IS NOT NULL
    AND (respondent, zone) IN (
      SELECT (respondent, zone) FROM labelled
      WHERE recent_max_7d IS NOT NULL AND df_peak_mw IS NOT NULL AND temp_fc_max IS NOT NULL
      GROUP BY respondent, zone HAVING count(DISTINCT summer_year) >= 2))
