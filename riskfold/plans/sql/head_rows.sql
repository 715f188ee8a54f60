SELECT * FROM bureau ORDER BY SK_ID_BUREAU LIMIT 1000
