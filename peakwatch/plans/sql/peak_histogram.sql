SELECT respondent, zone, CAST(floor(daily_peak_mw / 2000) * 2000 AS DOUBLE) AS bin_start_mw, count(*) AS n_days
FROM daily WHERE daily_peak_mw IS NOT NULL GROUP BY ALL
