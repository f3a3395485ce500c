-- uses: gold_features
SELECT *
FROM gold_features
QUALIFY row_number() OVER (ORDER BY ticker DESC, date DESC) <= count(*) OVER () // 6
