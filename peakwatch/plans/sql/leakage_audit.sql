SELECT f.respondent, f.zone, f.date_local, round(f.df_peak_mw, 0) AS df_peak_mw,
       round(f.s2d_top5_cutoff, 0) AS s2d_top5_cutoff, round(d.daily_peak_mw, 0) AS daily_peak_mw
FROM features f JOIN daily d USING (respondent, zone, date_local)
