-- uses: company_history_rebuild
SELECT * FROM company_history_rebuild
