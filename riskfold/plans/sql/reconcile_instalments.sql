WITH r AS (SELECT DISTINCT * FROM installments_payments),
i AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, min(DAYS_INSTALMENT) AS due_day, max(AMT_INSTALMENT) AS due_amount,
         count(*) FILTER (DAYS_ENTRY_PAYMENT IS NOT NULL AND AMT_PAYMENT IS NOT NULL) AS payments,
         coalesce(sum(AMT_PAYMENT) FILTER (DAYS_ENTRY_PAYMENT IS NOT NULL), 0) AS paid_amount
  FROM r GROUP BY ALL),
s AS (
  SELECT i.SK_ID_CURR, i.SK_ID_PREV, i.NUM_INSTALMENT_NUMBER, a.DAYS_ENTRY_PAYMENT AS day
  FROM i
  JOIN r a ON a.SK_ID_CURR = i.SK_ID_CURR AND a.SK_ID_PREV = i.SK_ID_PREV AND a.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM i.NUM_INSTALMENT_NUMBER
  JOIN r b ON b.SK_ID_CURR = i.SK_ID_CURR AND b.SK_ID_PREV = i.SK_ID_PREV AND b.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM i.NUM_INSTALMENT_NUMBER
    AND b.DAYS_ENTRY_PAYMENT <= a.DAYS_ENTRY_PAYMENT
  WHERE a.AMT_PAYMENT IS NOT NULL
  GROUP BY i.SK_ID_CURR, i.SK_ID_PREV, i.NUM_INSTALMENT_NUMBER, i.due_amount, a.DAYS_ENTRY_PAYMENT, a.AMT_PAYMENT, a.NUM_INSTALMENT_VERSION, a.DAYS_INSTALMENT, a.AMT_INSTALMENT
  HAVING sum(b.AMT_PAYMENT) >= i.due_amount - 0.0005),
f AS (SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, min(day) AS settled_day FROM s GROUP BY ALL)
SELECT i.SK_ID_CURR, i.SK_ID_PREV, i.NUM_INSTALMENT_NUMBER, due_day, due_amount, payments, paid_amount,
       round(due_amount - paid_amount, 3) AS open_amount, settled_day, settled_day - due_day AS days_late
FROM i LEFT JOIN f ON f.SK_ID_CURR = i.SK_ID_CURR AND f.SK_ID_PREV = i.SK_ID_PREV AND f.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM i.NUM_INSTALMENT_NUMBER
