SELECT SK_ID_BUREAU,
       count(MONTHS_BALANCE) AS months_count,
       avg(MONTHS_BALANCE) AS months_balance_mean,
       sum(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) / count(*) AS status_C,
       sum(CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END) / count(*) AS status_X,
       sum(CASE WHEN STATUS = '0' THEN 1 ELSE 0 END) / count(*) AS status_0,
       sum(CASE WHEN STATUS = '1' THEN 1 ELSE 0 END) / count(*) AS status_1,
       sum(CASE WHEN STATUS = '2' THEN 1 ELSE 0 END) / count(*) AS status_2,
       sum(CASE WHEN STATUS = '3' THEN 1 ELSE 0 END) / count(*) AS status_3,
       sum(CASE WHEN STATUS = '4' THEN 1 ELSE 0 END) / count(*) AS status_4,
       sum(CASE WHEN STATUS = '5' THEN 1 ELSE 0 END) / count(*) AS status_5
FROM bureau_balance GROUP BY SK_ID_BUREAU
