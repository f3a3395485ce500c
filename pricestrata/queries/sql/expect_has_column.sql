-- uses: bar_sources
SELECT source, row_count, 'has_date' AS check_name,
       list_contains(names, 'date')::BIGINT AS observed,
       1::BIGINT AS expected, observed = expected AS passed
FROM bar_sources
