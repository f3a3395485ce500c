-- uses: merged_returns, gold_labels
SELECT ticker, date, adj_close, momentum_12m, merged.excess_return_12m, merged.hit_2pct,
       CASE WHEN earlier.hit_2pct IS NULL THEN 'new_bar'
            WHEN earlier.excess_return_12m IS NULL AND merged.excess_return_12m IS NOT NULL
                THEN 'newly_labelled'
            ELSE 'existing' END AS status
FROM merged_returns AS merged LEFT JOIN gold_labels AS earlier USING (ticker, date)
WHERE bounds = 'fresh'
