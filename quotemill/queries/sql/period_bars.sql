-- uses: usable_prices
SELECT ticker, grain, date_trunc(grain, price_date)::DATE AS period_start,
    arg_min(open_price, price_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, price_date) AS close_price, sum(p.volume)::DECIMAL(30, 0) AS volume,
    sum(p.close_price * p.volume::DOUBLE) / nullif(sum(p.volume), 0)::DOUBLE AS weighted_close,
    count(*) AS trading_days
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM usable_prices) p
GROUP BY ticker, grain, period_start
