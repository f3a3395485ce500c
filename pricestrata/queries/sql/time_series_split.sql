-- uses: expanding_folds
SELECT test_fold AS fold, 'test' AS role, ordinal FROM expanding_folds WHERE test_fold IS NOT NULL
UNION ALL
SELECT unnest(range(5 - train_folds, 5))::INTEGER, 'train', ordinal FROM expanding_folds
