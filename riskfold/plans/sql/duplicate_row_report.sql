WITH c AS (
  SELECT 'application_train' AS table_name, (SELECT count(*) FROM application_train) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM application_train GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
  UNION ALL SELECT 'application_test' AS table_name, (SELECT count(*) FROM application_test) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM application_test GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
  UNION ALL SELECT 'bureau' AS table_name, (SELECT count(*) FROM bureau) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM bureau GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
  UNION ALL SELECT 'bureau_balance' AS table_name, (SELECT count(*) FROM bureau_balance) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM bureau_balance GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
  UNION ALL SELECT 'previous_application' AS table_name, (SELECT count(*) FROM previous_application) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM previous_application GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
  UNION ALL SELECT 'pos_cash_balance' AS table_name, (SELECT count(*) FROM pos_cash_balance) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM pos_cash_balance GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
  UNION ALL SELECT 'credit_card_balance' AS table_name, (SELECT count(*) FROM credit_card_balance) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM credit_card_balance GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
  UNION ALL SELECT 'installments_payments' AS table_name, (SELECT count(*) FROM installments_payments) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM installments_payments GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
  UNION ALL SELECT 'outside_preds_valid' AS table_name, (SELECT count(*) FROM outside_preds_valid) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM outside_preds_valid)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM outside_preds_valid GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
  UNION ALL SELECT 'outside_preds_test' AS table_name, (SELECT count(*) FROM outside_preds_test) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM outside_preds_test)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM outside_preds_test GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
  UNION ALL SELECT 'sample_submission' AS table_name, (SELECT count(*) FROM sample_submission) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sample_submission)) AS distinct_rows, (SELECT count(*) FROM (SELECT * FROM sample_submission GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_copies, repeated_groups FROM c
