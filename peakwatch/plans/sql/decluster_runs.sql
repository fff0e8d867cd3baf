SELECT respondent, zone, CAST(cluster_no AS BIGINT) AS cluster_no, any_value(u_mw) AS u_mw, min(date_local) AS first_date,
       max(date_local) AS last_date, count(*) AS n_days, max(daily_peak_mw) AS max_peak_mw
FROM (
  SELECT *, sum(CASE WHEN prev_pos IS NULL OR pos - prev_pos - 1 >= 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY respondent, zone ORDER BY date_local ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS cluster_no
  FROM (
    SELECT *, lag(pos) OVER (PARTITION BY respondent, zone ORDER BY date_local) AS prev_pos
    FROM (
      SELECT s.*, u.u_mw, row_number() OVER (PARTITION BY s.respondent, s.zone ORDER BY s.date_local) AS pos
      FROM labels s
      JOIN (SELECT respondent, zone, quantile_cont(daily_peak_mw, 0.9) AS u_mw FROM labels
            WHERE is_complete_summer AND daily_peak_mw IS NOT NULL GROUP BY ALL) u USING (respondent, zone)
      WHERE s.is_complete_summer AND s.daily_peak_mw IS NOT NULL)
    WHERE daily_peak_mw > u_mw))
GROUP BY respondent, zone, cluster_no
