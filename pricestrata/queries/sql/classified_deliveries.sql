-- Each delivery once, with its copies, its deadline and its class.
SELECT * REPLACE (CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close),
       timezone('America/New_York', date + INTERVAL 30 HOUR) AS deadline,
       CASE WHEN ticker IS NULL OR date IS NULL THEN 'unkeyed'
            WHEN (open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume > 0
                  AND isfinite(greatest(open, high, low, close))) IS NOT TRUE THEN 'invalid'
            WHEN received_at >= deadline THEN 'late'
            ELSE 'on_time' END AS class
FROM (SELECT *, count(*) AS copies FROM nightly_bars GROUP BY ALL)
