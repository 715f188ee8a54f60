SELECT PRODUCT_COMBINATION, count(*) AS applications,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS approved,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS refused,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') / count(*) AS approval_rate,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') / count(*) AS refusal_rate
FROM previous_application GROUP BY PRODUCT_COMBINATION
