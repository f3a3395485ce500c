-- uses: bar_sources
SELECT source, row_count, 'min_rows' AS check_name,
       row_count AS observed,
       500::BIGINT AS expected, observed >= expected AS passed
FROM bar_sources
