-- uses: bronze_prices
WITH factors AS (
    SELECT ticker, date, adj_close / close AS factor,
           lag(factor) OVER series AS earlier, lead(factor) OVER series AS later
    FROM bronze_prices
    WHERE ticker IS NOT NULL AND adj_close > 0
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
),
marked AS (
    SELECT ticker, date, factor,
           (round(factor / earlier, 9) > 1.2 AND round(factor / later, 9) > 1.2
            OR round(earlier / factor, 9) > 1.2 AND round(later / factor, 9) > 1.2) IS TRUE AS is_wrong
    FROM factors
),
compared AS (
    SELECT own.*, previous.date AS previous_date, own.factor / previous.factor AS ratio,
           round(greatest(own.factor, previous.factor) / least(own.factor, previous.factor), 9) AS step
    FROM marked AS own
    ASOF JOIN (FROM marked WHERE NOT is_wrong) AS previous
        ON own.ticker = previous.ticker AND own.date > previous.date
)
SELECT ticker, date,
       CASE WHEN is_wrong THEN 'wrong_price' WHEN step > 1.2 THEN 'split'
            WHEN ratio > 1 THEN 'dividend' ELSE 'unexplained' END AS kind,
       previous_date, factor, ratio
FROM compared
WHERE is_wrong OR step > 1.001
