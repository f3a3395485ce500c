SELECT ticker, date, volume FROM raw_prices
