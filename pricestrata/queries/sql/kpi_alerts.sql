-- uses: alpha_hit_rate, information_ratio, annual_turnover, feature_drift_psi, feed_deadline_report
WITH figures (kpi, year, observed, target) AS (
    SELECT 'alpha', year, alpha, 0.02::DOUBLE FROM alpha_hit_rate
    UNION ALL SELECT 'hit_rate', year, hit_rate, 0.55 FROM alpha_hit_rate
    UNION ALL SELECT 'information_ratio', year, yearly.information_ratio, 0.6
              FROM information_ratio AS yearly
    UNION ALL SELECT 'turnover', year, turnover, 2.5 FROM annual_turnover
    UNION ALL SELECT 'max_psi', year, max(psi), 0.25 FROM feature_drift_psi GROUP BY year
    UNION ALL SELECT 'on_time_share', year(date)::INTEGER, sum(on_time_count) / sum(bar_count), 1
              FROM feed_deadline_report GROUP BY year(date)
)
SELECT *, CASE CASE kpi WHEN 'turnover' THEN round(observed, 9) <= target
                        WHEN 'max_psi' THEN round(observed, 9) < target
                        ELSE round(observed, 9) >= target END
          WHEN true THEN 'ok' WHEN false THEN 'alert' ELSE 'unknown' END AS status
FROM figures
