SELECT respondent, zone, summer_year, count(*) AS n_days, min(date_local) AS first_date,
       max(date_local) AS last_date, count(daily_peak_mw) AS n_peak_days,
       count(*) FILTER (WHERE is_top5) AS n_top5, max(daily_peak_mw) AS max_peak_mw,
       bool_and(is_complete_summer) AS is_complete_summer
FROM labels GROUP BY ALL
