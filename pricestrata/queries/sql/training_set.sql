-- uses: drop_incomplete
SELECT row_number() OVER (ORDER BY ticker, date) - 1 AS ordinal, * FROM drop_incomplete
