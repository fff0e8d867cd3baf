SELECT respondent, zone, series_type, period, run_id, source_file, value, raw_row, reason FROM classified_demand WHERE reason IS NOT NULL
