-- uses: dated_training_rows
WITH ends AS (SELECT date, label_end FROM dated_training_rows),
periods AS (
    SELECT fold::INTEGER AS fold,
           days[len(days) - (5 - fold) * (len(days) // 6) + 1] AS test_start,
           days[len(days) - (4 - fold) * (len(days) // 6)] AS test_end
    FROM (SELECT list(DISTINCT date ORDER BY date) AS days, unnest(range(5)) AS fold FROM ends)
)
SELECT periods.*, count(*) FILTER (date >= test_start) AS n_test,
       count(*) FILTER (date < test_start AND label_end < test_start) AS n_train,
       count(*) FILTER (date < test_start AND label_end >= test_start) AS n_purged
FROM periods JOIN ends ON date <= test_end
GROUP BY ALL
