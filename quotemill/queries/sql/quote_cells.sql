SELECT batch_id, quote_date AS "date", cell.ticker AS ticker, replace(lower(cell.field_name), ' ', '_') AS field,
    CASE WHEN NOT isnan(cell.amount) THEN cell.amount END AS amount
FROM (SELECT batch_id, quote_date, unnest(cells) AS cell FROM vendor_quotes)
WHERE quote_date >= DATE '2025-07-01' - 1825 AND quote_date < DATE '2025-07-01'
