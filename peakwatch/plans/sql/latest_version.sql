SELECT respondent, zone, series_type, period, run_id, completed_at_utc, value, raw_row FROM current_versions
