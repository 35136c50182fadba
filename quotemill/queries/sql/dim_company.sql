-- The build time is left out: it differs from build to build.
SELECT md5(ticker || '-' || strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%g')) AS company_key, ticker, sector,
    dbt_valid_from AS valid_from, ifnull(dbt_valid_to, TIMESTAMP '9999-12-31') AS valid_to,
    dbt_valid_to IS NULL AS is_current, dbt_scd_id AS scd_id
FROM company_snapshot
