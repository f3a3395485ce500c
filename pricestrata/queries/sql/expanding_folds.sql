-- uses: training_set
WITH folds AS (
    SELECT fold::INTEGER AS fold, n - (5 - fold) * (n // 6) AS first_tested, n // 6 AS tested
    FROM (SELECT count(*) AS n, unnest(range(5)) AS fold FROM training_set)
)
SELECT ticker, date, ordinal,
       max(fold) FILTER (ordinal BETWEEN first_tested AND first_tested + tested - 1) AS test_fold,
       count(*) FILTER (ordinal < first_tested)::INTEGER AS train_folds
FROM training_set JOIN folds ON ordinal < first_tested + tested
GROUP BY ticker, date, ordinal
