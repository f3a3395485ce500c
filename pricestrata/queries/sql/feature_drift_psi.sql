-- uses: gold_features
WITH cells AS (
    SELECT feature, year(date)::INTEGER AS year, value
    FROM (SELECT * REPLACE (volume::DOUBLE AS volume) FROM gold_features)
    UNPIVOT (value FOR feature IN (open, high, low, close, adj_close, volume, momentum_12m))
),
deciles AS (
    SELECT feature, year + 1 AS year,
           [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, year, list(value ORDER BY value) AS sorted FROM cells GROUP BY ALL)
),
bins AS (
    SELECT feature, year, len([edge FOR edge IN edges IF edge < value]) AS bin,
           count(*) FILTER (age = 1) AS earlier, count(*) FILTER (age = 0) AS later
    FROM (SELECT feature, value, age, year + age AS year
          FROM (SELECT *, unnest([0, 1]) AS age FROM cells))
    JOIN deciles USING (feature, year)
    GROUP BY feature, year, bin
),
shares AS (
    SELECT *, greatest(earlier / sum(earlier) OVER whole, 0.0001) AS b,
           greatest(later / sum(later) OVER whole, 0.0001) AS c
    FROM bins
    WINDOW whole AS (PARTITION BY feature, year)
    QUALIFY sum(later) OVER whole > 0
)
SELECT feature, year, sum(earlier)::BIGINT AS base_count, sum(later)::BIGINT AS current_count,
       sum((c - b) * ln(c / b)) AS psi, psi >= 0.25 AS drifted
FROM shares
GROUP BY feature, year
