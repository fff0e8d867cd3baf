SELECT *, CAST(sum(caught) OVER point AS BIGINT) AS total_caught, quantile_cont(alarms, 0.5) OVER point AS median_alarms
FROM (
  SELECT respondent, zone, version, buffer_mw, summer_year,
         count(*) FILTER (WHERE alarm AND is_top5) AS caught, count(*) FILTER (WHERE alarm) AS alarms
  FROM (
    SELECT r.*, g.version, g.buffer_mw,
           coalesce(df_peak_mw IS NOT NULL AND df_peak_mw >= bar_mw - g.buffer_mw
                    AND (g.version = 'v2' OR NOT is_weekend), false) AS alarm
    FROM rule_v2 r CROSS JOIN (VALUES ('v1', 0.0::DOUBLE), ('v1', 1000.0), ('v1', 2000.0), ('v1', 3000.0),
                                      ('v1', 5000.0), ('v1', 8000.0), ('v2', 0.0), ('v2', 1000.0)) g(version, buffer_mw))
  GROUP BY ALL)
WINDOW point AS (PARTITION BY respondent, zone, version, buffer_mw)
