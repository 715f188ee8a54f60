WITH m AS (
  SELECT SK_ID_PREV, MONTHS_BALANCE::BIGINT AS month, SK_DPD FROM pos_cash_balance
  UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE::BIGINT, SK_DPD FROM credit_card_balance),
a AS (SELECT SK_ID_PREV, min(month) AS start, max(month) - min(month) AS last_age FROM m GROUP BY 1),
l AS (
  SELECT p.SK_ID_PREV, NAME_CONTRACT_TYPE, start, unnest(range(0, last_age + 1)) AS age
  FROM previous_application p JOIN a USING (SK_ID_PREV) WHERE NAME_CONTRACT_STATUS = 'Approved'),
b AS (
  SELECT l.SK_ID_PREV, l.NAME_CONTRACT_TYPE, l.age, coalesce(bool_or(m.SK_DPD >= 30), false) AS bad
  FROM l LEFT JOIN m ON m.SK_ID_PREV = l.SK_ID_PREV AND m.month - l.start <= l.age GROUP BY ALL)
SELECT NAME_CONTRACT_TYPE, age, count(*) AS loans, count(*) FILTER (bad) AS bad_loans, count(*) FILTER (bad) / count(*) AS bad_share
FROM b GROUP BY 1, 2
