-- uses: daily_returns
SELECT price_date, count(*) FILTER (simple_return > 0) AS advancers, count(*) FILTER (simple_return < 0) AS decliners,
    count(*) FILTER (simple_return = 0) AS unchanged, median(simple_return) AS median_return,
    (sum(advancers - decliners) OVER (ORDER BY price_date))::BIGINT AS advance_decline_line
FROM daily_returns
GROUP BY price_date
