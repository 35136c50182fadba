-- uses: stage_prices, dim_company
SELECT md5(s.ticker || '-' || price_date) AS price_key, s.ticker, price_date, company_key, sector,
    coalesce(price_date < valid_from::DATE, false) AS backfilled
FROM stage_prices s
LEFT JOIN (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY ticker) AS is_first FROM dim_company) v
    ON v.ticker = s.ticker
    AND price_date BETWEEN if(is_first, DATE '-infinity', valid_from::DATE) AND valid_to::DATE - 1
