WITH keys AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test),
long_ AS (
  SELECT 'bureau' AS source, SK_ID_CURR, column_name, category FROM
    (UNPIVOT (SELECT SK_ID_CURR, CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE FROM bureau)
     ON CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE INTO NAME column_name VALUE category)
  UNION ALL
  SELECT 'previous_application', SK_ID_CURR, column_name, category FROM
    (UNPIVOT (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT,
        NAME_CASH_LOAN_PURPOSE, NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_TYPE_SUITE,
        NAME_CLIENT_TYPE, NAME_GOODS_CATEGORY, NAME_SELLER_INDUSTRY, PRODUCT_COMBINATION FROM previous_application)
     ON COLUMNS(* EXCLUDE (SK_ID_CURR)) INTO NAME column_name VALUE category)
  UNION ALL
  SELECT 'pos_cash_balance', SK_ID_CURR, 'NAME_CONTRACT_STATUS', NAME_CONTRACT_STATUS FROM pos_cash_balance
  UNION ALL
  SELECT 'credit_card_balance', SK_ID_CURR, 'NAME_CONTRACT_STATUS', NAME_CONTRACT_STATUS FROM credit_card_balance),
totals AS (
  SELECT 'bureau' AS source, SK_ID_CURR, count(*) AS n FROM bureau GROUP BY SK_ID_CURR
  UNION ALL SELECT 'previous_application', SK_ID_CURR, count(*) FROM previous_application GROUP BY SK_ID_CURR
  UNION ALL SELECT 'pos_cash_balance', SK_ID_CURR, count(*) FROM pos_cash_balance GROUP BY SK_ID_CURR
  UNION ALL SELECT 'credit_card_balance', SK_ID_CURR, count(*) FROM credit_card_balance GROUP BY SK_ID_CURR)
SELECT l.SK_ID_CURR, l.source, l.column_name, l.category, count(*) / any_value(t.n) AS share
FROM long_ l JOIN totals t ON l.source = t.source AND l.SK_ID_CURR = t.SK_ID_CURR
WHERE l.SK_ID_CURR IN (SELECT SK_ID_CURR FROM keys) AND l.category IS NOT NULL
GROUP BY l.SK_ID_CURR, l.source, l.column_name, l.category
