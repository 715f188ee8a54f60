SELECT 'bureau' AS child_table, 'SK_ID_CURR' AS child_column, 'application_train,application_test' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_CURR IS NULL OR c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_rows,
    count(DISTINCT c.SK_ID_CURR) FILTER (WHERE c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_keys FROM bureau c
UNION ALL
SELECT 'previous_application' AS child_table, 'SK_ID_CURR' AS child_column, 'application_train,application_test' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_CURR IS NULL OR c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_rows,
    count(DISTINCT c.SK_ID_CURR) FILTER (WHERE c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_keys FROM previous_application c
UNION ALL
SELECT 'pos_cash_balance' AS child_table, 'SK_ID_CURR' AS child_column, 'application_train,application_test' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_CURR IS NULL OR c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_rows,
    count(DISTINCT c.SK_ID_CURR) FILTER (WHERE c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_keys FROM pos_cash_balance c
UNION ALL
SELECT 'credit_card_balance' AS child_table, 'SK_ID_CURR' AS child_column, 'application_train,application_test' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_CURR IS NULL OR c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_rows,
    count(DISTINCT c.SK_ID_CURR) FILTER (WHERE c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_keys FROM credit_card_balance c
UNION ALL
SELECT 'installments_payments' AS child_table, 'SK_ID_CURR' AS child_column, 'application_train,application_test' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_CURR IS NULL OR c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_rows,
    count(DISTINCT c.SK_ID_CURR) FILTER (WHERE c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_keys FROM installments_payments c
UNION ALL
SELECT 'bureau_balance' AS child_table, 'SK_ID_BUREAU' AS child_column, 'bureau' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_BUREAU IS NULL OR c.SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU AS k FROM bureau)) AS orphan_rows,
    count(DISTINCT c.SK_ID_BUREAU) FILTER (WHERE c.SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU AS k FROM bureau)) AS orphan_keys FROM bureau_balance c
UNION ALL
SELECT 'pos_cash_balance' AS child_table, 'SK_ID_PREV' AS child_column, 'previous_application' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_PREV IS NULL OR c.SK_ID_PREV NOT IN (SELECT SK_ID_PREV AS k FROM previous_application)) AS orphan_rows,
    count(DISTINCT c.SK_ID_PREV) FILTER (WHERE c.SK_ID_PREV NOT IN (SELECT SK_ID_PREV AS k FROM previous_application)) AS orphan_keys FROM pos_cash_balance c
UNION ALL
SELECT 'credit_card_balance' AS child_table, 'SK_ID_PREV' AS child_column, 'previous_application' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_PREV IS NULL OR c.SK_ID_PREV NOT IN (SELECT SK_ID_PREV AS k FROM previous_application)) AS orphan_rows,
    count(DISTINCT c.SK_ID_PREV) FILTER (WHERE c.SK_ID_PREV NOT IN (SELECT SK_ID_PREV AS k FROM previous_application)) AS orphan_keys FROM credit_card_balance c
UNION ALL
SELECT 'installments_payments' AS child_table, 'SK_ID_PREV' AS child_column, 'previous_application' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_PREV IS NULL OR c.SK_ID_PREV NOT IN (SELECT SK_ID_PREV AS k FROM previous_application)) AS orphan_rows,
    count(DISTINCT c.SK_ID_PREV) FILTER (WHERE c.SK_ID_PREV NOT IN (SELECT SK_ID_PREV AS k FROM previous_application)) AS orphan_keys FROM installments_payments c
UNION ALL
SELECT 'outside_preds_valid' AS child_table, 'SK_ID_CURR' AS child_column, 'application_train' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_CURR IS NULL OR c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train)) AS orphan_rows,
    count(DISTINCT c.SK_ID_CURR) FILTER (WHERE c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_train)) AS orphan_keys FROM outside_preds_valid c
UNION ALL
SELECT 'outside_preds_test' AS child_table, 'SK_ID_CURR' AS child_column, 'application_test' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_CURR IS NULL OR c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_rows,
    count(DISTINCT c.SK_ID_CURR) FILTER (WHERE c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_keys FROM outside_preds_test c
UNION ALL
SELECT 'sample_submission' AS child_table, 'SK_ID_CURR' AS child_column, 'application_test' AS parent_table,
    count(*) AS child_rows, count(*) FILTER (WHERE c.SK_ID_CURR IS NULL OR c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_rows,
    count(DISTINCT c.SK_ID_CURR) FILTER (WHERE c.SK_ID_CURR NOT IN (SELECT SK_ID_CURR AS k FROM application_test)) AS orphan_keys FROM sample_submission c
