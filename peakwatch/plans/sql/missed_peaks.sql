SELECT respondent, zone, date_local, is_weekend, df_peak_mw, s2d_top5_cutoff, bar_mw
FROM rule_v2
WHERE is_top5 AND NOT coalesce(df_peak_mw IS NOT NULL AND df_peak_mw >= bar_mw - 1000 AND NOT is_weekend, false)
