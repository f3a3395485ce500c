-- uses: gold_features
WITH bars AS (SELECT ticker, date, currency FROM gold_features JOIN securities USING (ticker)),
reports AS (
    SELECT DISTINCT ON (bars.ticker, date) bars.*, filing_id,
           CASE WHEN isfinite(net_income) AND isfinite(equity) AND equity > 0
                THEN net_income / equity END AS return_on_equity,
           CASE WHEN isfinite(guided_growth) THEN guided_growth END AS guided_growth
    FROM bars
    LEFT JOIN filings ON bars.ticker = filings.ticker AND epoch_us(filed_at) < epoch_us(date)
    ORDER BY period_end DESC, filed_at DESC, filing_id DESC
),
releases AS (
    SELECT DISTINCT ON (currency, date) currency, date, release_id,
           CASE WHEN isfinite(growth) THEN growth END AS macro_growth
    FROM (SELECT DISTINCT currency, date FROM bars) JOIN macro_releases USING (currency)
    WHERE epoch_us(released_at) < epoch_us(date)
    ORDER BY period_end DESC, released_at DESC, release_id DESC
)
SELECT * EXCLUDE (currency) FROM reports LEFT JOIN releases USING (currency, date)
