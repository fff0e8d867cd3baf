SELECT respondent, zone, date_local, summer_year, df_peak_mw, s2d_top5_cutoff, bar_mw, is_weekend, is_top5,
       coalesce(df_peak_mw IS NOT NULL AND df_peak_mw >= bar_mw - 1000, false) AS alarm
FROM rule_v2
