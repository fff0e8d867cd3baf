SELECT l.respondent, l.zone, l.date_local, l.summer_year, l.daily_peak_mw, l.is_top5, d.hour_of_peak
FROM labels l JOIN daily d USING (respondent, zone, date_local) WHERE l.is_complete_summer
