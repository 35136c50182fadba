SELECT ticker, first(sector ORDER BY rule_no, sector) AS sector FROM sector_map GROUP BY ticker
