-- uses: score_linear
WITH candidates AS (
    SELECT DISTINCT ON (month, ticker) date_trunc('month', date)::DATE AS month,
           ticker, date, prediction
    FROM score_linear
    WHERE prediction IS NOT NULL
    ORDER BY date DESC
),
picked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY prediction DESC, ticker) AS pick_rank
    FROM candidates
    QUALIFY pick_rank <= ceil(count(*) OVER (PARTITION BY month) / 5)
)
SELECT *, 1 / count(*) OVER (PARTITION BY month) AS weight FROM picked
