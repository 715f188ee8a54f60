WITH c AS (
  SELECT 'application_train' AS table_name, (SELECT count(*) FROM application_train) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train WHERE SK_ID_CURR IS NOT NULL)) AS rows_written
  UNION ALL SELECT 'application_test' AS table_name, (SELECT count(*) FROM application_test) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test WHERE SK_ID_CURR IS NOT NULL)) AS rows_written
  UNION ALL SELECT 'bureau' AS table_name, (SELECT count(*) FROM bureau) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau WHERE SK_ID_BUREAU IS NOT NULL AND SK_ID_CURR IS NOT NULL AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL UNION SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL))) AS rows_written
  UNION ALL SELECT 'bureau_balance' AS table_name, (SELECT count(*) FROM bureau_balance) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL AND SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL))) AS rows_written
  UNION ALL SELECT 'previous_application' AS table_name, (SELECT count(*) FROM previous_application) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL UNION SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL))) AS rows_written
  UNION ALL SELECT 'pos_cash_balance' AS table_name, (SELECT count(*) FROM pos_cash_balance) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL UNION SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL))) AS rows_written
  UNION ALL SELECT 'credit_card_balance' AS table_name, (SELECT count(*) FROM credit_card_balance) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL UNION SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL))) AS rows_written
  UNION ALL SELECT 'installments_payments' AS table_name, (SELECT count(*) FROM installments_payments) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL UNION SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL))) AS rows_written
  UNION ALL SELECT 'outside_preds_valid' AS table_name, (SELECT count(*) FROM outside_preds_valid) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM outside_preds_valid WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL))) AS rows_written
  UNION ALL SELECT 'outside_preds_test' AS table_name, (SELECT count(*) FROM outside_preds_test) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM outside_preds_test WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL))) AS rows_written
  UNION ALL SELECT 'sample_submission' AS table_name, (SELECT count(*) FROM sample_submission) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM sample_submission WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR IS NOT NULL AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL))) AS rows_written)
SELECT table_name, rows_read, rows_written, rows_read - rows_written AS rows_quarantined FROM c
